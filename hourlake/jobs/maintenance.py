"""Lake maintenance jobs: deduplication, partition repair and partition expiry.

Each job lists, plans and commits a bounded batch of hourly partitions at a time, and can run
concurrently with ingestion. Jobs are idempotent and safe to interrupt and rerun. Run only one
maintenance job, compaction or erasure at a time. ``between`` restricts a job to that hour range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.functions.actions import action_time
from hourlake.functions.clock import partition_keys
from hourlake.operators.etl import recompute_partition_columns
from hourlake.operators.frames import (
    broadcast_if_few_rows,
    cached,
    create_small_dataframe,
)
from hourlake.schemas import BIGINT, PARTITION_KEYS, STRING, build_schema
from hourlake.session import new_work_dir
from hourlake.sinks.commits import DataFile, new_commit_id
from hourlake.sinks.lake import HourRange, Lake
from hourlake.sinks.table import ParquetTable

_MOVES_SCHEMA = build_schema(
    from_dt=STRING, from_hr=STRING, dt=STRING, hr=STRING, row_count=BIGINT
)


def deduplicate(lake: Lake, between: HourRange | None = None) -> DataFrame:
    """Remove exact duplicate rows, rewriting only the partitions that contain duplicates.

    Returns the duplicated rows, each with its ``copy_count`` before deduplication.
    """
    schema = StructType([*lake.schema, *build_schema(copy_count=BIGINT)])
    duplicates_table = ParquetTable(
        lake.spark, new_work_dir(lake.spark, "repeats"), schema
    )
    for files in lake.file_batches(between):
        _deduplicate_files(lake, files, duplicates_table)
    return duplicates_table.read()


def with_duplicate_counts(deduped_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add each deduplicated row's original ``copy_count``, using the result of ``deduplicate``."""
    row_struct = F.struct(*deduped_df.columns)
    counts_df = duplicates_df.select(row_struct.alias("repeated"), "copy_count")
    joined_df = deduped_df.join(counts_df, row_struct == F.col("repeated"), "left")
    return joined_df.drop("repeated").fillna({"copy_count": 1})


def refile(lake: Lake, between: HourRange | None = None) -> DataFrame:
    """Move mispartitioned rows to the partition for the UTC hour of their event time.

    Only files containing such rows are rewritten. Returns a summary of the moves: ``from_dt``,
    ``from_hr``, the correct ``dt`` and ``hr``, and ``row_count``.
    """
    moves_table = ParquetTable(
        lake.spark, new_work_dir(lake.spark, "moves"), _MOVES_SCHEMA
    )
    for files in lake.file_batches(between):
        _rewrite_mispartitioned_files(lake, files, moves_table)
    return moves_table.read()


def expire_partitions(lake: Lake, cutoff: str) -> int:
    """Drop partitions dated before ``cutoff`` (``yyyy-MM-dd``), including their marker files.

    Their files are removed from the table directory. Rows with a null date are retained. Returns
    the number of rows dropped.
    """
    cutoff_dt = date.fromisoformat(cutoff).isoformat()
    expired_batches = lake.file_batches(
        on_day=lambda dt: dt is not None and dt < cutoff_dt
    )
    return sum(
        lake.retire(files, new_commit_id("expire")).rows_retired
        for files in expired_batches
    )


def _deduplicate_files(
    lake: Lake, files: Sequence[DataFile], duplicates_table: ParquetTable
) -> None:
    grouped_rows = lake.read_files(files).groupBy(*lake.schema.names)
    with cached(grouped_rows.agg(F.count("*").alias("copy_count"))) as deduped_df:
        duplicates_table.append(deduped_df.filter(F.col("copy_count") > 1))
        partition_stats = (
            deduped_df.groupBy(*PARTITION_KEYS)
            .agg(F.count("*"), F.max("copy_count"))
            .collect()
        )
        affected_counts = {
            (dt, hr): row_count
            for dt, hr, row_count, max_copies in partition_stats
            if max_copies > 1
        }
        if affected_counts:
            partitions_df = create_small_dataframe(
                lake.spark, affected_counts, build_schema(day=STRING, hour=STRING)
            )
            join_condition = [
                F.col("dt").eqNullSafe(F.col("day")),
                F.col("hr").eqNullSafe(F.col("hour")),
            ]
            rewrite_df = deduped_df.join(
                broadcast_if_few_rows(partitions_df, len(affected_counts)),
                join_condition,
                "left_semi",
            )
            lake.replace(
                [file for file in files if file.partition in affected_counts],
                lake.balanced(rewrite_df.drop("copy_count")),
                expected_rows=sum(affected_counts.values()),
                purpose="deduplicate",
            )


def _rewrite_mispartitioned_files(
    lake: Lake, files: Sequence[DataFile], moves_table: ParquetTable
) -> None:
    locations_df = lake.read_files(files).select(
        F.col("dt").alias("from_dt"),
        F.col("hr").alias("from_hr"),
        *partition_keys(action_time()),
        F.input_file_name().alias("file"),
    )
    partition_matches = F.col("from_dt").eqNullSafe(F.col("dt")) & F.col(
        "from_hr"
    ).eqNullSafe(F.col("hr"))
    with cached(
        locations_df.filter(~partition_matches).groupBy(*locations_df.columns).count()
    ) as mispartitioned_df:
        grouped_moves = mispartitioned_df.groupBy("from_dt", "from_hr", *PARTITION_KEYS)
        moves_table.append(grouped_moves.agg(F.sum("count").alias("row_count")))
        paths = {
            lake.path_of(uri)
            for (uri,) in mispartitioned_df.select("file").distinct().collect()
        }
    if affected_files := [file for file in files if file.path in paths]:
        rewrite_df = lake.balanced(
            recompute_partition_columns(lake.read_files(affected_files))
        )
        lake.replace(
            affected_files,
            rewrite_df,
            sum(file.rows for file in affected_files),
            "refile",
        )
