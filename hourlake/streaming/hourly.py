"""Incrementally maintained summary tables with one row per hourly lake partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourlake.functions.actions import ACTION_TYPES, action_type_counts
from hourlake.operators.etl import to_lake_rows
from hourlake.operators.frames import create_small_dataframe
from hourlake.reports.traffic import hourly_traffic
from hourlake.schemas import BIGINT, PARTITION_KEYS, STRING, build_schema
from hourlake.sinks.keyed import KeyedTable
from hourlake.sinks.lake import Hour, Lake, to_ledger_entries
from hourlake.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Batch,
    Trigger,
    for_each_batch,
)


class HourlyCounts:
    """Action counts by hour and action type, computed from a stream of typed actions.

    With one row per hour, the table is small enough to serve as the aggregation state: each batch
    adds its counts to the stored totals. This also allows bootstrapping from an existing lake.
    """

    _counts = ("row_count", *(f"{action_type}_count" for action_type in ACTION_TYPES))
    schema = build_schema(dt=STRING, hr=STRING, **dict.fromkeys(_counts, BIGINT))

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, self.schema, PARTITION_KEYS)

    def start_from(self, lake_df: DataFrame) -> None:
        """Bootstrap the counts from rows that predate the stream. Repeated calls are no-ops."""
        if self.table.has_version(1) and not self.table.has_version(0):
            raise RuntimeError("the stream has already begun without a starting count")
        self.table.upsert(self._count(lake_df), version=0)

    def follow(
        self, actions_df: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the streaming query that adds actions to the hourly counts."""
        return for_each_batch(
            to_lake_rows(actions_df), self._add, self.table.checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        return self.table.read()

    def _add(self, batch: Batch) -> None:
        sum_exprs = (F.sum(name).alias(name) for name in self._counts)
        updated_hours_df = (
            self._count(batch.rows)
            .withColumn("is_new", F.lit(True))
            .unionByName(self.read(), allowMissingColumns=True)
            .groupBy(*PARTITION_KEYS)
            .agg(F.max("is_new").alias("is_new"), *sum_exprs)
            .filter("is_new")
        )
        self.table.upsert(updated_hours_df, version=batch.number + 1)

    @staticmethod
    def _count(lake_df: DataFrame) -> DataFrame:
        by_hour = lake_df.groupBy(*PARTITION_KEYS)
        return by_hour.agg(F.count("*").alias("row_count"), *action_type_counts())


class HourlyAudience:
    """Hourly counts of rows, distinct users and distinct sessions, updated from lake commits.

    Distinct counts are not additive, so each partition affected by a commit is recomputed from
    its own files. No other partitions are scanned.
    """

    _counts = ("row_count", "user_count", "session_count")
    schema = build_schema(dt=STRING, hr=STRING, **dict.fromkeys(_counts, BIGINT))

    def __init__(self, lake: Lake, root: str):
        self.lake = lake
        self.table = KeyedTable(lake.spark, root, self.schema, PARTITION_KEYS)

    def follow(self, trigger: Trigger = EVERY_MINUTE) -> StreamingQuery:
        """Start a streaming query that refreshes the summary as commits arrive."""
        commits_df = self.lake.commit_stream()
        return for_each_batch(commits_df, self._recount, self.table.checkpoint, trigger)

    def refresh(self) -> DataFrame:
        """Process the commits since the last refresh and return the recomputed hours."""
        previous_version = self.table.last_version()
        self.follow(AVAILABLE_NOW).awaitTermination()
        return self.table.read(newer_than=previous_version)

    def read(self) -> DataFrame:
        """Return the summary for every non-empty hour."""
        return self.table.read().filter(F.col("row_count") > 0)

    def _recount(self, batch: Batch) -> None:
        affected_partitions_df = (
            to_ledger_entries(batch.rows).select(*PARTITION_KEYS).distinct()
        )
        hours = [Hour(*row) for row in affected_partitions_df.collect()]
        # Default to zero so that stale counts are overwritten when a commit empties a partition.
        zero_rows = ((*hour, 0, 0, 0) for hour in hours)
        recomputed_df = (
            create_small_dataframe(batch.rows.sparkSession, zero_rows, self.schema)
            .union(
                hourly_traffic(self.lake.read_hours(hours)).select(*self.schema.names)
            )
            .groupBy(*PARTITION_KEYS)
            .agg(*(F.max(name).alias(name) for name in self._counts))
        )
        self.table.upsert(recomputed_df, batch.number)
