"""Shared CLI options and helpers that build objects from the parsed arguments."""

import inspect
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable

from pyspark.sql import SparkSession

from hourlake.sinks.lake import Hour, Lake
from hourlake.sinks.table import DEFAULT_FILE_BYTES
from hourlake.sources.topics import (
    LATEST,
    MESSAGES_PER_BATCH,
    START_POSITIONS,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from hourlake.streaming.runner import EVERY_MINUTE, Trigger

Commands = _SubParsersAction

_MEGABYTE = 1024 * 1024


def add_command(
    subparsers: Commands,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *shared_options: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``handler`` as its help text."""
    help_text = inspect.getdoc(handler)
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(run=handler)
    for add_options in shared_options:
        add_options(parser)
    return parser


def key_value(setting: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument."""
    key, value = setting.split("=", maxsplit=1)
    return key, value


def logs(parser: ArgumentParser) -> None:
    """Add the option for the log file location."""
    parser.add_argument(
        "--logs", required=True, help="folder or glob of tab-separated log files"
    )


def lake(parser: ArgumentParser) -> None:
    """Add the options used by ``open_lake``."""
    parser.add_argument(
        "--lake", required=True, help="the table's folder, as s3a://bucket/actions"
    )
    parser.add_argument(
        "--max-file-mb",
        type=float,
        default=DEFAULT_FILE_BYTES / _MEGABYTE,
        help="size at which a Parquet file is closed (default: %(default)g)",
    )


def topic(parser: ArgumentParser) -> None:
    """Add the options used by ``open_topic``."""
    parser.add_argument(
        "--topic", required=True, help="a Kafka topic; without --servers, a folder"
    )
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--group", help="Kafka consumer group")
    parser.add_argument(
        "--max-messages",
        type=int,
        default=MESSAGES_PER_BATCH,
        help="most Kafka messages in one batch; the rest follow later (default: %(default)d)",
    )
    parser.add_argument(
        "--kafka-option",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="any other option of Spark's Kafka connector; may be repeated",
    )


def start(parser: ArgumentParser) -> None:
    """Add the option for a new consumer's starting position in the topic."""
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=LATEST,
        help="where to start while there is no checkpoint (default: %(default)s)",
    )


def checkpoint(parser: ArgumentParser) -> None:
    """Add the option for the streaming checkpoint location."""
    parser.add_argument(
        "--checkpoint", required=True, help="durable folder for the job's progress"
    )


def trigger(parser: ArgumentParser) -> None:
    """Add the options used by ``build_trigger``."""
    parser.add_argument(
        "--interval",
        type=float,
        default=EVERY_MINUTE.interval_seconds,
        help="seconds between checkpoints, at which files are closed (default: %(default)g)",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )


def hours(parser: ArgumentParser) -> None:
    """Add an optional hour range filter."""
    parser.add_argument(
        "--between",
        type=Hour.parse,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="look only at these hours, written as yyyy-MM-ddTHH and both included",
    )


def open_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Build a ``Lake`` from the parsed arguments."""
    return Lake(spark, args.lake, max_file_bytes=int(args.max_file_mb * _MEGABYTE))


def open_topic(spark: SparkSession, args: Namespace) -> Topic:
    """Build a ``KafkaTopic`` if ``--servers`` is set, otherwise a ``FolderTopic``."""
    if not args.servers:
        return FolderTopic(spark, args.topic)
    kafka_options = dict(args.kafka_option)
    return KafkaTopic(
        spark, args.servers, args.topic, args.group, args.max_messages, kafka_options
    )


def build_trigger(args: Namespace) -> Trigger:
    """Build a streaming ``Trigger`` from the parsed arguments."""
    return Trigger(args.interval, drain=args.once)
