"""Product and category rankings, and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import (
    in_session_timeline,
    is_click,
    is_order,
    parse_id_list,
    to_id_array,
)
from hourlake.operators.baskets import frequent_pairs
from hourlake.operators.frames import broadcast_if_small
from hourlake.operators.graphs import page_rank
from hourlake.operators.ranking import top, top_per_group
from hourlake.operators.sequences import TIME_BUCKET_MS, count_transitions
from hourlake.session import cut_lineage


def top_categories(actions: DataFrame, count: int = 10) -> DataFrame:
    """Return the top categories, ranked by clicks, then orders, then payments."""
    ids_by_metric = {
        "click_count": to_id_array(F.col("click_category_id")),
        "order_count": parse_id_list(F.col("order_category_ids")),
        "payment_count": parse_id_list(F.col("pay_category_ids")),
    }
    category_counts = (
        actions.withColumns(ids_by_metric)
        .unpivot([], list(ids_by_metric), "counts_as", "ids")
        .withColumn("category_id", F.explode("ids"))
        .groupBy("category_id")
        .agg(
            *(
                F.count_if(F.col("counts_as") == metric).alias(metric)
                for metric in ids_by_metric
            )
        )
    )
    order_by = [*map(F.desc, ids_by_metric), "category_id"]
    return top(category_counts, order_by, count).select(
        "place", *category_counts.columns
    )


def area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, per_area: int = 3
) -> DataFrame:
    """Return each area's most clicked products, with the top city by clicks for each.

    Clicks on products or from cities missing from the lookup tables are excluded.
    """
    city_clicks = (
        actions.filter(is_click())
        .groupBy(
            "city_id", F.col("click_product_id").cast("bigint").alias("product_id")
        )
        .agg(F.count("*").alias("clicks"))
    )
    area_clicks = (
        city_clicks.join(broadcast_if_small(cities), "city_id")
        .join(broadcast_if_small(products), "product_id")
        .groupBy("area", "product_id", "product_name")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.min(F.struct(-F.col("clicks"), "city_id", "city_name", "clicks")).alias(
                "top_city"
            ),
        )
    )
    return top_per_group(
        area_clicks, ["area"], [F.desc("click_count"), "product_id"], per_area
    ).select(
        "area",
        "place",
        "product_id",
        "product_name",
        "click_count",
        F.col("top_city.city_name").alias("top_city_name"),
        (F.col("top_city.clicks") / F.col("click_count")).alias("top_city_share"),
    )


def find_co_ordered_products(actions: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    Duplicate rows count as one order. Baskets of all sizes are included.
    """
    order_keys = ["user_id", "session_id", "action_time_ms", "order_product_ids"]
    orders = actions.filter(is_order()).select(*order_keys).distinct()
    baskets = orders.select(parse_id_list(F.col("order_product_ids")).alias("items"))
    return frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "order_count", "lift"
    )


def click_rank(actions: DataFrame) -> DataFrame:
    """Compute each clicked product's PageRank in the graph of consecutive clicks within sessions."""
    clicks = actions.filter(in_session_timeline() & is_click())
    transitions = count_transitions(
        clicks, "session_id", "action_time_ms", "click_product_id", TIME_BUCKET_MS
    )
    transitions = cut_lineage(transitions.withColumnRenamed("steps", "weight"))
    scores = page_rank(
        nodes=transitions.select(F.col("source").alias("node")).distinct(),
        edges=transitions.filter(F.col("source") != F.col("target")),
    )
    return scores.select(F.col("node").cast("bigint").alias("product_id"), "score")
