"""Column-level data quality checks for the lake: profiling, orphan IDs and hot keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import user_id_or_null, parse_id_list, to_id_array
from hourlake.operators.frames import broadcast_if_small, merge_group_key
from hourlake.schemas import BAD_TIME_MS, EVENT_COLUMNS, NO_ID, TEXT_FIELDS

_KEY_COLUMNS = ("user_id", "session_id", "click_product_id", "search_keyword")
# The error of a frequent-items sketch with n counters is at most this factor * row count / n.
_SKETCH_ERROR_FACTOR = 3.5


def profile_columns(actions: DataFrame) -> DataFrame:
    """Compute null, sentinel and exact distinct counts and max length per ``dt`` and column."""
    value = F.col("value")
    numeric_columns = [name for name in EVENT_COLUMNS if name not in TEXT_FIELDS]
    sentinel = F.when(F.col("column_name") == "action_time_ms", BAD_TIME_MS).otherwise(
        NO_ID
    )
    numeric_profile = _profile_column_group(
        actions, numeric_columns, value == sentinel, F.lit(None).cast("int")
    )
    return numeric_profile.union(
        _profile_column_group(actions, list(TEXT_FIELDS), value == "", F.length(value))
    )


def find_orphan_ids(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Find city and product IDs that are missing from the lookup tables, per referencing column."""
    id_arrays = actions.select(
        "user_id",
        to_id_array(F.col("city_id")).alias("city_id"),
        to_id_array(F.col("click_product_id")).alias("click_product_id"),
        parse_id_list(F.col("order_product_ids")).alias("order_product_ids"),
        parse_id_list(F.col("pay_product_ids")).alias("pay_product_ids"),
    )
    referenced_ids = (
        id_arrays.unpivot("user_id", None, "column_name", "ids")
        .withColumn("is_city", F.col("column_name") == "city_id")
        .withColumn("id", F.explode("ids"))
    )
    city_ids = cities.select(F.lit(True).alias("is_city"), F.col("city_id").alias("id"))
    lookup_ids = city_ids.union(products.select(F.lit(False), "product_id"))
    return (
        referenced_ids.join(
            broadcast_if_small(lookup_ids), ["is_city", "id"], "left_anti"
        )
        .groupBy("column_name", F.col("id").alias("orphan_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(user_id_or_null()).alias("user_count"),
        )
    )


def find_hot_keys(actions: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Estimate which users, sessions, products and keywords have at least ``min_share`` of rows.

    Builds a fixed-size frequent-items sketch per column in a single pass, avoiding a shuffle by
    key. The estimation error is at most ``min_share / 10`` of the total row count.
    """
    top_k = math.ceil(1.1 / min_share)
    num_counters = math.ceil(10 * _SKETCH_ERROR_FACTOR / min_share)
    sketches = (
        F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
        for name in _KEY_COLUMNS
    )
    top_keys = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {top_k})"
        )
        .cast("array<struct<key_value: string, estimated_rows: bigint>>")
        .alias(name)
        for name in _KEY_COLUMNS
    )
    return (
        actions.withColumn("group", merge_group_key())
        .groupBy("group")
        .agg(F.count("*").alias("row_count"), *sketches)
        .groupBy(F.lit("all"))
        .agg(F.sum("row_count").alias("row_count"), *top_keys)
        .unpivot("row_count", list(_KEY_COLUMNS), "column_name", "keys")
        .select("row_count", "column_name", F.inline("keys"))
        .filter(F.col("estimated_rows") >= F.col("row_count") * min_share)
        .dropna(subset="key_value")
        .drop("row_count")
    )


def _profile_column_group(
    actions: DataFrame, columns: list[str], is_sentinel: Column, length: Column
) -> DataFrame:
    """Profile columns of the same type, computing metrics from pre-aggregated value counts."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    unpivoted = actions.unpivot("dt", columns, "column_name", "value")
    value_counts = unpivoted.groupBy("dt", "column_name", "value").count()
    return value_counts.groupBy("dt", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(F.col("value").isNull()).alias("null_count"),
        count_rows_where(is_sentinel).alias("sentinel_count"),
        F.count("value").alias("distinct_count"),
        F.max(length).alias("max_length"),
    )
