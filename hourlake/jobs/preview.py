"""Preview the first records of log files, reading as little of each file as possible."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.log_scan import LINES_PER_RECORD, is_record, scan_lines
from hourlake.operators.normalize import preview
from hourlake.sources.logs import list_logs, read_log_heads, read_numbered_logs

_FILES_PER_BATCH = 200


def preview_logs(
    spark: SparkSession, location: str, records_per_file: int = 10
) -> Iterator[DataFrame]:
    """Yield a ``preview`` for each batch of files at ``location`` (a file, directory or glob).

    Only the head of each file is read, unless it has too few records and the file has more lines.
    """
    paths = list_logs(spark, location)
    while batch_paths := list(islice(paths, _FILES_PER_BATCH)):
        yield preview(
            _read_preview_lines(spark, batch_paths, records_per_file), records_per_file
        )


def _read_preview_lines(
    spark: SparkSession, paths: Sequence[str], records_per_file: int
) -> DataFrame:
    line_limit = records_per_file * LINES_PER_RECORD
    heads_df = read_log_heads(spark, paths, line_limit)
    needs_full_read = (F.count("*") == line_limit) & (
        F.count_if(is_record()) < records_per_file
    )
    file_flags = (
        scan_lines(heads_df).groupBy("file_path").agg(needs_full_read).collect()
    )
    if not (
        incomplete_paths := [
            path for path, is_incomplete in file_flags if is_incomplete
        ]
    ):
        return heads_df
    full_files_df = read_numbered_logs(spark, incomplete_paths).select(
        *heads_df.columns
    )
    return heads_df.filter(~F.col("file_path").isin(incomplete_paths)).union(
        full_files_df
    )
