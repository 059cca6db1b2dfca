"""Batch loading of log files directly into the lake, bypassing the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.jobs.journal import FileJournal
from hourlake.operators.etl import to_lake_rows
from hourlake.operators.frames import cached
from hourlake.operators.log_scan import records, select_rejected_lines, scan_lines
from hourlake.operators.normalize import normalize
from hourlake.schemas import (
    BIGINT,
    FILE_PATH_FIELD,
    PARTITION_KEYS,
    REJECTED_LINES_SCHEMA,
    STRING,
    build_schema,
)
from hourlake.sinks.commits import Commit
from hourlake.sinks.lake import Lake
from hourlake.sinks.table import METADATA_DIR, ParquetTable
from hourlake.sources.files import list_files
from hourlake.sources.logs import FILES_PER_BATCH, add_line_numbers, read_logs

FILE_COUNTS_SCHEMA = build_schema(
    file_name=STRING, dt=STRING, hr=STRING, row_count=BIGINT, file_path=STRING
)

_LOAD_JOURNAL_PATH = f"{METADATA_DIR}/loads"


def rejected_table(lake: Lake) -> ParquetTable:
    """Return the table of malformed log lines, with file, line number and rejection reason."""
    return lake.side_table(
        "rejected_lines", StructType([*REJECTED_LINES_SCHEMA, FILE_PATH_FIELD])
    )


def file_counts_table(lake: Lake) -> ParquetTable:
    """Return the table of row counts per log file and partition."""
    return lake.side_table("file_counts", FILE_COUNTS_SCHEMA)


def ingest_lines(lines_df: DataFrame, lake: Lake, commit_id: str) -> Commit:
    """Append the records in ``lines_df`` to the lake and write rejected lines to a side table.

    Idempotent: a retry with the same lines and ``commit_id`` performs only the remaining writes.
    """
    with cached(normalize(scan_lines(lines_df)).drop("date")) as normalized_df:
        records_df = to_lake_rows(records(normalized_df), "file_name", "file_path")
        commit = lake.append(records_df.drop("file_name", "file_path"), commit_id)
        rejected_table(lake).append(
            select_rejected_lines(add_line_numbers(normalized_df)), commit_id
        )
        by_file = records_df.groupBy("file_name", "file_path", *PARTITION_KEYS)
        counts_df = by_file.agg(F.count("*").alias("row_count")).select(
            *FILE_COUNTS_SCHEMA.names
        )
        file_counts_table(lake).append(counts_df, commit_id)
    return commit


def load_logs(
    input_path: str, lake: Lake, files_per_commit: int = FILES_PER_BATCH
) -> int:
    """Incrementally load files from a directory or glob, skipping paths already loaded.

    Each commit's file manifest is written before any of its files are read, so a rerun completes
    interrupted commits with the same files and then loads only new ones.
    Returns the number of rows loaded.
    """
    journal = FileJournal(lake.spark, lake.folder.uri(_LOAD_JOURNAL_PATH))
    rows_loaded = 0
    files_df = list_files(lake.spark, input_path)
    for commit_id, paths in journal.batches(files_df, "load", files_per_commit):
        rows_loaded += ingest_lines(
            read_logs(lake.spark, paths), lake, commit_id
        ).rows_added
        journal.finish(commit_id)
    return rows_loaded
