"""Exact frequent-pair counts for market basket analysis.

Most infrequent pairs are pruned before they are generated. Identical baskets are deduplicated and
weighted, and items below the minimum support are dropped. For each item, the longest basket whose
weight is below the minimum support (the ``spared`` column) is excluded from candidate generation,
since any frequent pair must also occur in another basket. That basket is only probed for candidates
found elsewhere, so a very large one-off basket has linear rather than quadratic cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.basics import integer_divide
from hourlake.operators.salting import key_totals, salted_join
from hourlake.session import cut_lineage

# Long baskets are self-joined in chunks of this many items to distribute the work across tasks.
_ITEMS_PER_CHUNK = 64


def frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return pairs ``a < b`` found in at least ``min_count`` baskets, with ``count`` and ``lift``.

    Each row of ``baskets`` has an array of distinct ``items``; empty baskets are ignored. Lift is
    the ratio of observed co-occurrences to those expected if the items were independent.
    """
    weighted_baskets = cut_lineage(
        baskets.groupBy(F.sort_array("items").alias("items"))
        .agg(F.count("*").alias("weight"))
        .withColumn("basket", F.monotonically_increasing_id())
        .filter(F.size("items") > 0)
    )
    basket_count = weighted_baskets.agg(F.sum("weight")).first()[0] or 0

    items = _frequent_items(weighted_baskets, min_count)
    basket_lookup = items.select(
        F.col("basket").alias("spared"), F.col("item").alias("b"), "weight"
    )
    pair_count = F.col("found") + F.coalesce("weight", F.lit(0))
    lift = (
        pair_count
        * float(basket_count)
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return (
        _generate_candidate_pairs(items)
        .join(basket_lookup, ["spared", "b"], "left")
        .filter(pair_count >= min_count)
        .select("a", "b", pair_count.alias("count"), lift.alias("lift"))
    )


def _frequent_items(weighted_baskets: DataFrame, min_count: int) -> DataFrame:
    """Return one row per basket and frequent item.

    Each row includes the item's support ``count`` and its excluded basket (``spared``).
    """
    items = weighted_baskets.withColumn("length", F.size("items")).select(
        "basket", "weight", "length", F.posexplode("items").alias("at", "item")
    )
    length_if_infrequent = F.when(F.col("weight") < min_count, F.col("length"))
    item_stats = key_totals(
        items,
        ["item"],
        F.sum("weight").alias("count"),
        F.max_by("basket", length_if_infrequent).alias("spared"),
    )
    frequent = cut_lineage(item_stats.filter(F.col("count") >= min_count))
    return cut_lineage(salted_join(items, frequent, ["item"], sizes=frequent))


def _generate_candidate_pairs(items: DataFrame) -> DataFrame:
    """Generate pairs with their count (``found``) outside the smaller item's excluded basket."""
    chunk = integer_divide(F.col("at"), _ITEMS_PER_CHUNK)
    remaining_chunks = F.sequence(
        chunk, integer_divide(F.col("length") - 1, _ITEMS_PER_CHUNK)
    )
    left_items = items.filter(~F.col("basket").eqNullSafe(F.col("spared"))).select(
        "basket",
        F.explode(remaining_chunks).alias("stretch"),
        F.col("item").alias("a"),
        F.col("count").alias("count_a"),
        "spared",
    )
    right_items = items.select(
        "basket",
        chunk.alias("stretch"),
        F.col("item").alias("b"),
        F.col("count").alias("count_b"),
        "weight",
    )
    return (
        left_items.join(right_items.hint("merge"), ["basket", "stretch"])
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b", "count_a", "count_b", "spared")
        .agg(F.sum("weight").alias("found"))
    )
