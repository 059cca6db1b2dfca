"""CLI commands for ingesting actions into the lake."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hourlake.cli import options
from hourlake.cli.options import add_command, open_lake, open_topic, build_trigger
from hourlake.jobs.load import load_logs
from hourlake.jobs.preview import preview_logs
from hourlake.jobs.publish import Producer
from hourlake.sinks.catalog import CatalogLake, lake_rows_query
from hourlake.streaming.ingest import ingest_log_folder, ingest_query, ingest_topic
from hourlake.streaming.services import LogToLakePipeline

_SOURCE = "actions"


def add_commands(subparsers: options.Commands) -> None:
    """Register the commands that preview, publish and ingest actions."""
    logs = options.logs
    topic = options.topic
    lake = options.lake
    stream_options = options.checkpoint, options.trigger

    parser = add_command(subparsers, "preview", _preview, logs)
    parser.add_argument(
        "--records", type=int, default=10, help="per file (default: %(default)d)"
    )

    parser = add_command(subparsers, "publish", _publish, logs, topic)
    parser.add_argument(
        "--journal", required=True, help="folder for progress, rejects and counts"
    )

    parser = add_command(
        subparsers, "ingest", _ingest, topic, lake, options.start, *stream_options
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed message"
    )
    parser.add_argument(
        "--drop-repeats", action="store_true", help="land each event only once"
    )

    parser = add_command(
        subparsers, "insert", _insert, topic, lake, options.start, *stream_options
    )
    parser.add_argument("--table", required=True, help="the lake's name in the catalog")
    parser.add_argument(
        "--select",
        help=f"SQL that makes lake rows of the table '{_SOURCE}' (default: one for each action)",
    )

    parser = add_command(subparsers, "add-fields", _add_fields, lake)
    parser.add_argument(
        "fields", nargs="+", metavar="NAME:TYPE", help="as device:string build:int"
    )

    parser = add_command(subparsers, "run", _run, logs, topic, lake, options.trigger)
    parser.add_argument(
        "--state", required=True, help="durable folder for checkpoints and journal"
    )

    add_command(subparsers, "load", _load, logs, lake)
    add_command(subparsers, "watch", _watch, logs, lake, *stream_options)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Print the first converted records of each log file, without publishing anything."""
    for preview_df in preview_logs(spark, args.logs, args.records):
        for record in (
            preview_df.orderBy("file_path", "record_no")
            .drop("file_path")
            .toLocalIterator()
        ):
            print(record.asDict())


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish log records as JSON messages, skipping files already recorded in the journal."""
    producer = Producer(spark, open_topic(spark, args), args.journal)
    delivery_stats = producer.publish_logs(args.logs)
    print(f"{delivery_stats.sent} records sent, {delivery_stats.failed} lines failed")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the lake with exactly-once semantics."""
    ingest_topic(
        open_topic(spark, args),
        open_lake(spark, args),
        args.checkpoint,
        start=args.start,
        strict=args.strict,
        drop_repeats=args.drop_repeats,
        trigger=build_trigger(args),
    ).awaitTermination()


def _insert(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic through a SQL query into the lake, registered as a catalog table."""
    lake = open_lake(spark, args)
    ingest_query(
        open_topic(spark, args),
        _SOURCE,
        args.select or lake_rows_query(_SOURCE, added=lake.added_fields),
        CatalogLake(lake, args.table),
        args.checkpoint,
        start=args.start,
        trigger=build_trigger(args),
    ).awaitTermination()


def _add_fields(spark: SparkSession, args: Namespace) -> None:
    """Add message fields to the lake schema. Takes effect the next time ingestion starts."""
    open_lake(spark, args).add_fields(
        StructType.fromDDL(f"struct<{', '.join(args.fields)}>")
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline: publish log files to the topic and ingest it into the lake."""
    pipeline = LogToLakePipeline(
        args.logs, open_topic(spark, args), open_lake(spark, args), args.state
    )
    if args.once:
        pipeline.run_once()
    else:
        pipeline.serve(build_trigger(args))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new log files directly into the lake, without a topic."""
    print(f"{load_logs(args.logs, open_lake(spark, args))} rows loaded")


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a log directory into the lake, without a topic."""
    lake = open_lake(spark, args)
    ingest_log_folder(
        args.logs, lake, args.checkpoint, trigger=build_trigger(args)
    ).awaitTermination()
