"""Plans for individual ingestion stages and end-to-end ingestion jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourlake.audits.partitions import (
    summarize_files,
    compute_partition_growth,
    summarize_partitions,
)
from hourlake.jobs.publish import Producer, republish
from hourlake.operators.etl import to_lake_rows
from hourlake.operators.log_scan import find_rejected_lines, records, scan_lines
from hourlake.operators.normalize import normalize, preview
from hourlake.operators.wire import decode, encode, decode_valid_actions
from hourlake.plans import working
from hourlake.schemas import ACTION_FIELDS
from hourlake.session import save_working_copy, with_settings, new_work_dir
from hourlake.sinks.catalog import (
    CatalogLake,
    ingest_statement,
    lake_rows_query,
    register_source,
)
from hourlake.sinks.lake import Lake
from hourlake.sinks.table import DEFAULT_FILE_BYTES, ParquetTable
from hourlake.sources.files import bulk_listing_settings
from hourlake.sources.tables import read_table, stream_table
from hourlake.sources.topics import EARLIEST
from hourlake.streaming.ingest import ingest_actions, ingest_query, ingest_topic
from hourlake.streaming.lag import LAG_SCHEMA, record_lag
from hourlake.streaming.runner import AVAILABLE_NOW


def log_scan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log records into 13 string fields plus file and line number, saving rejects separately."""
    save_working_copy(rejected_log_lines(spark, data_dir), "rejected-lines")
    return records(scan_lines(working.log_lines(spark, data_dir)))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable log lines with their file, line number and rejection reason."""
    return find_rejected_lines(working.log_lines(spark, data_dir)).drop("file_path")


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw string records to their message types, with sentinels for invalid values."""
    return normalize(working.raw_actions(spark, data_dir))


def preview_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each log file, as they would be published."""
    return preview(working.log_lines(spark, data_dir)).drop("file_path")


def wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each typed action as a JSON message, alongside its user, session and time."""
    messages = encode(read_table(spark, data_dir, "wire_events"))
    return messages.select("user_id", "session_id", "action_time", "value")


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic message as valid, tombstone or malformed, and decode the valid ones."""
    return decode(working.topic_messages(spark, data_dir)).drop("sent_at", "value")


def etl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each typed action into a lake row, with its date and hour."""
    return to_lake_rows(read_table(spark, data_dir, "wire_events"))


def publish_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logs and count the sent, failed and skipped lines per file."""
    producer = Producer(
        spark, working.create_empty_topic(spark), new_work_dir(spark, "journal")
    )
    delivery = producer.publish_lines(working.log_lines(spark, data_dir))
    return delivery.by_file.drop("run_id", "file_path")


def lake_republish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the lake's actions to a new topic and read its messages back."""
    topic = working.create_empty_topic(spark)
    republish(working.user_actions(spark, data_dir), topic)
    return decode_valid_actions(topic.read()).select(*ACTION_FIELDS)


def stream_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into a new lake and return the lake's rows."""
    topic = working.open_retained_topic(spark, data_dir)
    lake = working.create_empty_lake(spark)
    checkpoint = working.new_checkpoint_path(spark)
    ingest_topic(
        topic, lake, checkpoint, start=EARLIEST, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return lake.read()


def stream_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and record the processing time and lag of each valid message."""
    topic = working.open_retained_topic(spark, data_dir)
    checkpoint = working.new_checkpoint_path(spark)
    lag_table = ParquetTable(spark, new_work_dir(spark, "lags"), LAG_SCHEMA)
    record_lag(
        topic, lag_table, checkpoint, start=EARLIEST, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return lag_table.read()


def rolling_file_sink(
    spark: SparkSession, data_dir: str, max_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Stream the typed actions into size-limited files and summarize the files per hourly partition."""
    lake = Lake(spark, new_work_dir(spark, "lake"), max_file_bytes=max_file_bytes)
    actions = stream_table(spark, data_dir, "wire_events")
    ingest_actions(
        actions, lake, working.new_checkpoint_path(spark), trigger=AVAILABLE_NOW
    ).awaitTermination()
    return summarize_files(lake)


def sql_insert_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed actions to the lake with a SQL insert and report growth per hourly partition."""
    actions = read_table(spark, data_dir, "wire_events")
    with _temporary_table_names(working.create_working_lake(spark, data_dir)) as (
        source,
        sink,
    ):
        register_source(actions, source)
        sink.insert(ingest_statement(source, sink.name))
        return _materialize(
            compute_partition_growth(working.user_actions(spark, data_dir), sink.read())
        )


def stream_sql_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with a streaming SQL query and summarize the sink table's hourly partitions."""
    topic = working.open_retained_topic(spark, data_dir)
    checkpoint = working.new_checkpoint_path(spark)
    with _temporary_table_names(working.create_empty_lake(spark)) as (source, sink):
        ingest_query(
            topic,
            source,
            lake_rows_query(source),
            sink,
            checkpoint,
            start=EARLIEST,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
        return _materialize(summarize_partitions(sink.read()))


def _materialize(result: DataFrame) -> DataFrame:
    """Materialize a result to Parquet so it stays readable after its source tables are unregistered."""
    bulk_listing_df = with_settings(result, bulk_listing_settings(result.sparkSession))
    path = new_work_dir(result.sparkSession, "result")
    bulk_listing_df.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


@contextmanager
def _temporary_table_names(lake: Lake) -> Iterator[tuple[str, CatalogLake]]:
    """Yield a unique source view name and a uniquely named lake table; unregister both on exit."""
    suffix = uuid.uuid4().hex
    source = f"actions_{suffix}"
    sink = CatalogLake(lake, f"lake_{suffix}")
    try:
        yield source, sink
    finally:
        lake.spark.catalog.dropTempView(source)
        sink.unregister()
