"""Order-dependent operations that stay parallel under key skew.

A window over a session or a topic partition would sort all of its rows in one task. Instead, each
key's rows are split into buckets (the ``slice`` column) covering a fixed ``span`` of positions, such
as ten minutes. A row-level window runs within each bucket, and a second window over one summary row
per bucket carries state across bucket boundaries. The results match a single window over the key.

Keys and positions must not be null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.basics import integer_divide
from hourlake.functions.clock import MINUTE_MS
from hourlake.operators.salting import key_totals, salt_hot_keys
from hourlake.session import cut_lineage

TIME_BUCKET_MS = 10 * MINUTE_MS


def count_transitions(
    df: DataFrame, key: str, position: str, value: str, span: int
) -> DataFrame:
    """Count the transitions (``steps``) from each ``source`` value to the ``target`` that follows it.

    A key's rows are ordered by ``position`` and then ``value``, which must not be null. Duplicates
    count once. The last row of a key yields a transition with a null target.
    """
    bucket_window = Window.partitionBy(key, "slice").orderBy(position, "source")
    deduplicated = df.select(key, position, F.col(value).alias("source")).distinct()
    ordered = _with_position_bucket(deduplicated, position, span).withColumns(
        {
            "target": F.lead("source").over(bucket_window),
            "opening": F.first("source").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    next_bucket_first = F.lead("opening").over(Window.partitionBy(key).orderBy("slice"))
    within_bucket = ordered.filter(F.col("target").isNotNull())
    across_buckets = ordered.filter(F.col("target").isNull()).withColumn(
        "target", next_bucket_first
    )
    return (
        within_bucket.union(across_buckets)
        .groupBy("source", "target")
        .agg(F.count("*").alias("steps"))
    )


def running_max(
    df: DataFrame, key: str, position: str, value: str, span: int
) -> DataFrame:
    """Add ``running_max``, the key's maximum ``value`` up to and including the current position.

    ``key`` and ``position`` must uniquely identify a row, so that ``span`` bounds the rows per bucket.
    ``df`` is read twice.
    """
    bucketed = _with_position_bucket(df, position, span)
    bucket_maxima = bucketed.groupBy(key, "slice").agg(F.max(value).alias("peak"))
    bucket_window = Window.partitionBy(key, "slice").orderBy(position)
    bucket_running_max = F.max(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(
        _with_preceding_max(bucket_maxima, key), [key, "slice"]
    ).select(
        *df.columns, F.greatest("earlier_peak", bucket_running_max).alias("running_max")
    )


def as_of_join(
    df: DataFrame, facts: DataFrame, key: str, position: str, span: int
) -> DataFrame:
    """Add ``latest``: the key's last fact at or before each row, as a struct, or null if none.

    ``key`` and ``position`` must uniquely identify a fact. ``df`` may contain any number of
    duplicates, since skewed buckets are salted.
    """
    bucket_keys = [key, "slice"]
    left = _with_position_bucket(df, position, span).withColumn("is_row", F.lit(True))
    fact = F.struct(position, *facts.drop(key, position).columns).alias("fact")
    right = _with_position_bucket(facts.select(key, position, fact), position, span)

    bucket_sizes = cut_lineage(key_totals(left, bucket_keys))
    latest_per_bucket = right.groupBy(*bucket_keys).agg(F.max("fact").alias("peak"))
    carried_forward = (
        _with_preceding_max(
            latest_per_bucket.unionByName(bucket_sizes, allowMissingColumns=True), key
        )
        .dropna(subset=["key_rows", "earlier_peak"])
        .select(
            *bucket_keys,
            f"earlier_peak.{position}",
            F.col("earlier_peak").alias("fact"),
        )
    )
    left, right = salt_hot_keys(
        left, right.unionByName(carried_forward), bucket_keys, bucket_sizes
    )

    facts_first = Window.partitionBy(*bucket_keys, "salt").orderBy(
        position, F.asc_nulls_first("is_row")
    )
    running_window = facts_first.rowsBetween(Window.unboundedPreceding, 0)
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("latest", F.last("fact", ignorenulls=True).over(running_window))
        .filter("is_row")
        .select(*df.columns, "latest")
    )


def _with_position_bucket(df: DataFrame, position: str, span: int) -> DataFrame:
    return df.withColumn("slice", integer_divide(F.col(position), span))


def _with_preceding_max(buckets: DataFrame, key: str) -> DataFrame:
    """Add ``earlier_peak``, the maximum ``peak`` over the key's preceding buckets."""
    preceding = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return buckets.withColumn("earlier_peak", F.max("peak").over(preceding))
