"""Recommend popular products from each user's preferred categories.

Each product is ranked by distinct users in two ranking groups (the ``shelf`` column): its category
and the global catalog. A user's score for a product is their interest in the group times the
product's share of the group's popularity, taking the maximum over both groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.actions import happened_between, has_user, is_click
from hourlake.functions.basics import integer_divide
from hourlake.functions.clock import epoch_ms
from hourlake.operators.ranking import top_per_group
from hourlake.operators.salting import lookup_join
from hourlake.session import cut_lineage

_GLOBAL_CATEGORY = -1
_NO_CATEGORY = -2
# Interest in the global group is equivalent to clicking this many products in one category.
_GLOBAL_INTEREST_WEIGHT = 4
_PRODUCTS_PER_BUCKET = 100_000


def recommend(actions: DataFrame, cutoff: str, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` unclicked products for each user with clicks before ``cutoff``."""
    category = F.when(F.col("click_category_id") >= 0, F.col("click_category_id"))
    interactions = cut_lineage(
        actions.filter(has_user() & is_click() & happened_between(0, epoch_ms(cutoff)))
        .groupBy(
            "user_id", F.col("click_product_id").cast("bigint").alias("product_id")
        )
        .agg(F.max(category.otherwise(_NO_CATEGORY)).alias("category"))
    )
    unseen = (
        _generate_candidates(interactions, top_k)
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("category").alias("times_seen"))
        .filter(F.col("times_seen") == 0)
    )
    recommendations = top_per_group(
        unseen, ["user_id"], [F.desc("score"), "product_id"], top_k
    )
    return recommendations.select("user_id", "place", "product_id", "score")


def _generate_candidates(interactions: DataFrame, top_k: int) -> DataFrame:
    """Generate scored candidates guaranteed to include each user's top unseen products.

    If a user has clicked ``n`` products in a group, its best unseen products are among the top
    ``n + top_k``. Scoring only those avoids a cross join of users and products.
    """
    products = cut_lineage(_aggregate_product_stats(interactions))
    clicked = lookup_join(
        interactions.drop("category"), products, ["product_id"], products.count()
    )
    interests = cut_lineage(
        _explode_ranking_groups(clicked)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("clicked"))
    )
    max_rank = (interests.agg(F.max("clicked")).first()[0] or 0) + top_k
    top_products = cut_lineage(
        _top_products_per_group(_explode_ranking_groups(products), max_rank)
    )

    ranks = F.sequence(F.lit(1), F.col("clicked").cast("int") + top_k)
    candidate_ranks = interests.withColumn("spot", F.explode(ranks))
    is_category = F.col("shelf") != _GLOBAL_CATEGORY
    interest = F.when(is_category, F.col("clicked")).otherwise(_GLOBAL_INTEREST_WEIGHT)
    return (
        lookup_join(
            candidate_ranks, top_products, ["shelf", "spot"], top_products.count()
        )
        .filter(F.col("product_id").isNotNull())
        .select("user_id", "product_id", (interest * F.col("share")).alias("score"))
    )


def _aggregate_product_stats(interactions: DataFrame) -> DataFrame:
    """Count distinct ``users`` per product and pick its ``category`` with the most users."""
    by_category = interactions.groupBy("product_id", "category").agg(
        F.count("*").alias("users")
    )
    return by_category.groupBy("product_id").agg(
        F.sum("users").alias("users"),
        F.max(F.struct("users", "category"))["category"].alias("category"),
    )


def _explode_ranking_groups(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "shelf", F.explode(F.array("category", F.lit(_GLOBAL_CATEGORY)))
    )


def _top_products_per_group(products: DataFrame, max_rank: int) -> DataFrame:
    """Return each group's top ``max_rank`` products with rank (``spot``) and popularity ``share``.

    To avoid sorting a whole group in one task, equally popular products are bucketed by id.
    Cumulative bucket counts give each bucket's rank offset, so products are sorted only within
    their bucket.
    """
    bucket_keys = ["shelf", "users", "slice"]
    rank_offset = F.col("before")
    products = products.withColumn(
        "slice", integer_divide(F.col("product_id"), _PRODUCTS_PER_BUCKET)
    )
    group_window = Window.partitionBy("shelf")
    cumulative_count = F.sum("count").over(
        group_window.orderBy(F.desc("users"), "slice")
    )
    buckets = (
        products.groupBy(*bucket_keys)
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
        .withColumn(
            "share",
            F.col("users") / F.sum(F.col("users") * F.col("count")).over(group_window),
        )
        .filter(rank_offset < max_rank)
    )
    rank = rank_offset + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("product_id")
    )
    ranked = products.join(buckets, bucket_keys).withColumn("spot", rank.cast("int"))
    return ranked.filter(F.col("spot") <= max_rank).select(
        "shelf", "spot", "product_id", "share"
    )
