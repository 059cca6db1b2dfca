"""Running totals within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.session import cut_lineage


def with_exclusive_running_total(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add a ``before`` column: the sum of ``value_col`` over preceding rows with the same ``key``.

    Rows are range-partitioned evenly. The running total is computed within each partition, then
    offset by the totals of preceding partitions. Null keys form their own group, and ties are
    broken arbitrarily.
    """
    # Cut lineage twice: both the tie-breaker ids and the sampled range bounds can change on retry.
    indexed_df = cut_lineage(df.withColumn("tie", F.monotonically_increasing_id()))
    range_id = F.struct(F.col(key).alias("key"), F.spark_partition_id().alias("number"))
    partitioned_df = indexed_df.repartitionByRange(key, *order_by, "tie").withColumn(
        "range", range_id
    )
    partitioned_df = cut_lineage(partitioned_df)

    def sum_preceding(window):
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    range_offset = sum_preceding(
        Window.partitionBy("range.key").orderBy("range.number")
    )
    local_total = sum_preceding(Window.partitionBy("range").orderBy(*order_by, "tie"))
    totals_df = partitioned_df.groupBy("range").agg(F.sum(value_col).alias(value_col))
    joined_df = partitioned_df.join(
        totals_df.select("range", range_offset.alias("carried")), "range"
    )
    return joined_df.select(
        *df.columns, (F.col("carried") + local_total).alias("before")
    )
