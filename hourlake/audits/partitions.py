"""Partition-level audits of the lake: row counts, files, commits and missing hours."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.basics import integer_divide
from hourlake.functions.clock import HOUR_MS, partition_keys, utc_date, utc_hour
from hourlake.operators.frames import create_small_dataframe, union_by_name
from hourlake.schemas import BIGINT, PARTITION_KEYS, STRING, build_schema
from hourlake.sinks.commits import DataFile
from hourlake.sinks.lake import Hour, Lake


def summarize_partitions(actions: DataFrame) -> DataFrame:
    """Return total and distinct row counts and the event time range for each partition."""
    distinct_rows = actions.groupBy(*actions.columns).count()
    return distinct_rows.groupBy(*PARTITION_KEYS).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min("action_time_ms").alias("first_time_ms"),
        F.max("action_time_ms").alias("last_time_ms"),
    )


def compute_partition_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return per-partition row counts for two table snapshots and the difference between them."""
    tagged_before = before.select(*PARTITION_KEYS, F.lit(False).alias("is_later"))
    combined = tagged_before.union(after.select(*PARTITION_KEYS, F.lit(True)))
    rows_before = F.count_if(~F.col("is_later"))
    rows_after = F.count_if("is_later")
    return combined.groupBy(*PARTITION_KEYS).agg(
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
    )


def summarize_files(lake: Lake) -> DataFrame:
    """Return the row count, file count and largest file size for each partition."""
    file_columns = ["_metadata.file_name", "_metadata.file_size"]
    file_stats = lake.read().groupBy(*PARTITION_KEYS, *file_columns).count()
    return file_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("file_size").alias("largest_file_bytes"),
    )


def summarize_compaction(lake: Lake, files_before: Iterable[DataFile]) -> DataFrame:
    """Count each partition's total and distinct rows, and its files before and after compaction."""
    file_counts = Counter(file.partition for file in files_before)
    before = create_small_dataframe(
        lake.spark,
        ((*hour, count) for hour, count in file_counts.items()),
        build_schema(dt=STRING, hr=STRING, files_before=BIGINT),
    )
    after = summarize_files(lake).select(
        *PARTITION_KEYS, F.col("file_count").alias("files_after")
    )
    row_counts = summarize_partitions(lake.read()).drop("first_time_ms", "last_time_ms")
    return outer_join_by_hour(row_counts, before, after)


def summarize_commits(lake: Lake) -> DataFrame:
    """Return the row count, commit count and marker status for each partition in the ledger."""
    commit_stats = outer_join_by_hour(
        _aggregate_commits(lake), _read_markers(lake)
    ).dropna(subset="commit_count")
    return commit_stats.fillna({"has_marker": False})


def audit_ledger(lake: Lake) -> DataFrame:
    """Run ``compare_with_ledger`` on a lake, using its own ledger and markers."""
    return compare_with_ledger(lake.read(), lake.ledger(), _read_markers(lake))


def compare_with_ledger(
    actions: DataFrame, commits: DataFrame, markers: DataFrame
) -> DataFrame:
    """Reconcile committed and stored row counts for each partition.

    A partition is ``sound`` if the counts match and it either has a marker or is empty. Otherwise
    it has lost files, or has been written to by a job that bypasses the ledger.
    """
    committed_counts = commits.groupBy(*PARTITION_KEYS).agg(
        F.sum("row_count").alias("committed_rows")
    )
    stored_counts = actions.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("stored_rows")
    )
    marked_partitions = markers.select(*PARTITION_KEYS, F.lit(True).alias("has_marker"))
    partition_stats = (
        outer_join_by_hour(committed_counts, stored_counts, marked_partitions)
        .fillna(0)
        .fillna(False)
    )
    stored_rows = F.col("stored_rows")
    is_consistent = (stored_rows == F.col("committed_rows")) & (
        F.col("has_marker") | (stored_rows == 0)
    )
    return partition_stats.withColumn("sound", is_consistent)


def find_missing_hours(
    actions: DataFrame, first_hour: Hour, last_hour: Hour
) -> DataFrame:
    """Find runs of consecutive empty hours from ``first_hour`` to ``last_hour``, inclusive."""
    hour = F.col("id")
    expected_hours = actions.sparkSession.range(
        first_hour.start_ms, last_hour.start_ms + 1, HOUR_MS, 1
    )
    stored_hours = (
        actions.filter(F.col("dt").between(first_hour.dt, last_hour.dt))
        .select("dt", "hr")
        .distinct()
    )
    missing_hours = expected_hours.select(hour, *partition_keys(hour)).join(
        stored_hours, ["dt", "hr"], "left_anti"
    )

    # The unpartitioned window has one row per missing hour, so the time range bounds its size.
    run_id = integer_divide(hour, HOUR_MS) - F.row_number().over(Window.orderBy(hour))
    return (
        missing_hours.withColumn("run", run_id)
        .groupBy("run")
        .agg(
            utc_date(F.min(hour)).alias("first_dt"),
            utc_hour(F.min(hour)).alias("first_hr"),
            utc_date(F.max(hour)).alias("last_dt"),
            utc_hour(F.max(hour)).alias("last_hr"),
            F.count("*").cast("int").alias("hour_count"),
        )
        .drop("run")
    )


def outer_join_by_hour(*hourly_dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join of DataFrames that have one row per hour."""
    combined = union_by_name(hourly_dfs)
    value_columns = combined.drop(*PARTITION_KEYS).columns
    return combined.groupBy(*PARTITION_KEYS).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def _aggregate_commits(lake: Lake) -> DataFrame:
    commits_by_hour = lake.ledger().groupBy(*PARTITION_KEYS)
    return commits_by_hour.agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("commit_count")
    )


def _read_markers(lake: Lake) -> DataFrame:
    marked_partitions = create_small_dataframe(
        lake.spark, lake.marked_hours(), build_schema(dt=STRING, hr=STRING)
    )
    return marked_partitions.withColumn("has_marker", F.lit(True))
