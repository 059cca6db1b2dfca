"""Shared helpers for file-based sources."""

import posixpath
import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hourlake.folder import Folder
from hourlake.session import while_opening


def source_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it percent-encoded."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def literal_path(path: str) -> str:
    """Escape wildcard characters in ``path``, since Spark's readers treat paths as globs."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def bulk_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that list paths with one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def use_bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply ``bulk_listing_settings`` while opening a reader."""
    return while_opening(spark, bulk_listing_settings(spark))


def list_files(spark: SparkSession, location: str, literal: bool = False) -> DataFrame:
    """Return the ``path`` of each non-empty file matching a file path, folder or glob."""
    with use_bulk_listing(spark):
        files_df = spark.read.load(
            literal_path(location) if literal else location, "binaryFile"
        )
    return files_df.select(
        F.regexp_replace("path", r"^(\w+):/(?!/)", "$1:///").alias("path")
    )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, with an optional limit per batch.

    By default, Spark silently skips files whose modification time is over a week older than the
    newest file's, which would drop restored or late-arriving files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    reader = create_file_stream_reader(spark, max_files_per_batch).schema(schema)
    location = Folder(spark, path)
    if location.is_file():
        # Spark only streams folders and globs, so use a glob that matches just this file.
        parent, name = posixpath.split(literal_path(location.root))
        return reader.parquet(f"{parent}/{{{name}}}")
    return reader.parquet(literal_path(location.root))
