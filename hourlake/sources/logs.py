"""Read headerless tab-separated log files, one row per line.

Large files are read in parallel splits, so line numbers are unknown at read time. Each row carries
its position instead, and ``add_line_numbers`` computes the line numbers where they are needed.
"""

import posixpath
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.folder import map_concurrently
from hourlake.operators.frames import broadcast_if_few_rows, create_small_dataframe
from hourlake.schemas import FILE_PATH_FIELD, LOG_LINES_SCHEMA
from hourlake.session import cut_lineage
from hourlake.sources.files import (
    list_files,
    use_bulk_listing,
    literal_path,
    source_file_name,
    create_file_stream_reader,
)

# Limits the data a batch keeps on the executors and the work to redo after a failure.
FILES_PER_BATCH = 5000

_SPLIT_KEY_COLUMNS = ["file_path", "split_start"]


def list_logs(spark: SparkSession, location: str) -> Iterator[str]:
    """Return the sorted paths of the log files matching a file path, folder or glob."""
    return (
        row.path
        for row in list_files(spark, location).orderBy("path").toLocalIterator()
    )


def read_logs(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """Read log lines from a file, folder or glob, or from a list of paths (see ``list_logs``)."""
    paths = (
        location
        if isinstance(location, str)
        else [literal_path(path) for path in location]
    )
    with use_bulk_listing(spark):
        return add_line_sequence(_to_log_lines(spark.read.text(paths)))


def read_logs_in_batches(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    """Like ``read_logs``, but yield batches of at most ``FILES_PER_BATCH`` files."""
    paths = list_logs(spark, location)
    while batch_paths := list(islice(paths, FILES_PER_BATCH)):
        yield read_logs(spark, batch_paths)


def read_log_heads(
    spark: SparkSession, paths: Sequence[str], line_count: int
) -> DataFrame:
    """Read and number the first ``line_count`` lines of a few files without scanning the rest."""

    def read_head(path: str) -> list[tuple]:
        lines = enumerate(spark.read.text(literal_path(path)).head(line_count), start=1)
        return [
            (posixpath.basename(path), line_no, line.value, path)
            for line_no, line in lines
        ]

    rows = (
        row for head_rows in map_concurrently(read_head, paths) for row in head_rows
    )
    return create_small_dataframe(
        spark, rows, StructType([*LOG_LINES_SCHEMA, FILE_PATH_FIELD])
    )


def stream_logs(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream log lines from ``folder``. Files must be added atomically, for example by a rename.

    Apply ``add_line_sequence`` to each micro-batch to match the output of ``read_logs``.
    """
    return _to_log_lines(
        create_file_stream_reader(spark, max_files_per_batch).text(folder)
    )


def add_line_sequence(lines_df: DataFrame) -> DataFrame:
    """Add ``line_seq``, which increases by one per line within each file split."""
    return lines_df.withColumn("line_seq", F.monotonically_increasing_id())


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file if it is missing. ``lines_df`` must contain whole files.

    Lines that pass downstream filters may be shuffled, so this is best for selecting a few lines.
    """
    return (
        lines_df
        if "line_no" in lines_df.columns
        else _apply_split_offsets(lines_df, _compute_split_offsets(lines_df))
    )


def read_numbered_logs(spark: SparkSession, location: str | Sequence[str]) -> DataFrame:
    """Read logs with ``line_no``, precomputing the split offsets to avoid shuffling the lines."""
    lines_df = read_logs(spark, location)
    offsets_df = cut_lineage(_compute_split_offsets(lines_df))
    return _apply_split_offsets(
        lines_df, broadcast_if_few_rows(offsets_df, offsets_df.count())
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the offset that converts ``line_seq`` to a line number for each split."""
    splits_df = lines_df.groupBy(_SPLIT_KEY_COLUMNS).agg(
        F.count("*").alias("lines"), F.max("line_seq").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    return splits_df.select(
        *_SPLIT_KEY_COLUMNS, (last_line_no - F.col("last")).alias("shift")
    )


def _apply_split_offsets(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    line_no = (F.col("line_seq") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, _SPLIT_KEY_COLUMNS).select(
        *lines_df.columns, line_no
    )


def _to_log_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        source_file_name().alias("file_name"),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
