"""Shared plan helpers for reading inputs and creating scratch lakes, topics and checkpoint paths."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.jobs.derive import write_copy
from hourlake.session import new_work_dir
from hourlake.sinks.lake import Lake
from hourlake.sources.tables import read_table, table_path
from hourlake.sources.topics import FolderTopic


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines."""
    return read_table(spark, data_dir, "log_lines")


def raw_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw action records, with all fields as strings."""
    return read_table(spark, data_dir, "raw_actions")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages."""
    return read_table(spark, data_dir, "topic_messages")


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested user actions."""
    return read_table(spark, data_dir, "user_actions")


def actions_path(data_dir: str) -> str:
    """Return the path of the ``user_actions`` table."""
    return table_path(data_dir, "user_actions")


def read_lookup_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the city and product lookup tables."""
    return read_table(spark, data_dir, "city_info"), read_table(
        spark, data_dir, "product_info"
    )


def open_retained_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the ``topic_messages`` table as a topic to stream from."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def create_empty_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in the shared directory."""
    return FolderTopic(spark, new_work_dir(spark, "topic"))


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique streaming checkpoint location in the shared directory."""
    return new_work_dir(spark, "checkpoint")


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared directory."""
    return Lake(spark, new_work_dir(spark, "lake"))


def create_working_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Copy the ingested actions into a new lake, preserving their date and hour partitions."""
    return write_copy(spark, actions_path(data_dir), new_work_dir(spark, "lake"))
