"""Readers for the named tables in a data folder.

Each table is a Parquet file or folder at ``<data folder>/<name>.parquet``. It may be unpartitioned
or, like a lake, partitioned into ``dt=/hr=`` folders.
"""

from pyspark.sql import DataFrame, SparkSession

from hourlake import schemas
from hourlake.sources.files import stream_parquet

TABLES = {
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "raw_actions": schemas.RAW_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "wire_events": schemas.WIRE_SCHEMA,
    "user_actions": schemas.LAKE_SCHEMA,
    "lake_commits": schemas.LAKE_COMMITS_SCHEMA,
    "lake_markers": schemas.LAKE_MARKERS_SCHEMA,
    "city_info": schemas.CITIES_SCHEMA,
    "product_info": schemas.PRODUCTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's existing files, followed by new files as they are added."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])
