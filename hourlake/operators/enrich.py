"""Enrich actions with city and product attributes from lookup tables.

A lookup table is broadcast only if its files are small. Larger tables use a shuffle join, with
adaptive query execution handling skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import is_order, is_payment, mentioned_ids
from hourlake.operators.frames import broadcast_if_small, with_column_evaluated_once
from hourlake.schemas import PARTITION_KEYS

LOOKUP_COLUMNS = ("city_name", "area", "product_name", "seller_type")


def with_lookups(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the name and area of the city, and the name and seller type of the clicked product.

    All actions are preserved; the added columns are null where the id is null or unmatched.
    """
    product_lookup = products.withColumnRenamed("product_id", "click_product_id")
    return (
        actions.join(broadcast_if_small(cities), "city_id", "left")
        .join(broadcast_if_small(product_lookup), "click_product_id", "left")
        .select(*actions.columns, *LOOKUP_COLUMNS)
    )


def explode_product_lines(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per action, ``stage`` (order or pay) and product in that stage's id list.

    ``mention_count`` is the number of times the product occurs in the list. It is computed within
    the row, which avoids a shuffle and keeps duplicate actions separate.
    """
    action_cols = ["user_id", "session_id", "action_time_ms"]
    id_lists = [
        F.col("order_product_ids").alias("order"),
        F.col("pay_product_ids").alias("pay"),
    ]
    stages = actions.filter(is_order() | is_payment()).unpivot(
        [*action_cols, *PARTITION_KEYS], id_lists, "stage", "id_list"
    )

    # Sorting makes duplicate product ids adjacent; keep only the last occurrence of each.
    ids = F.col("ids")
    position = F.col("at")
    product_id = F.col("product_id")
    is_duplicate = product_id == F.get(ids, position - 1)
    first_position = F.when(
        is_duplicate, F.array_position(ids, product_id) - 1
    ).otherwise(position)
    return (
        with_column_evaluated_once(
            stages, "ids", F.sort_array(mentioned_ids(F.col("id_list")))
        )
        .select("*", F.posexplode(ids).alias("at", "product_id"))
        .filter(~product_id.eqNullSafe(F.get(ids, position + 1)))
        .withColumn("mention_count", (position - first_position + 1).cast("int"))
        .join(broadcast_if_small(products), "product_id", "left")
        .select(
            *action_cols,
            "stage",
            "product_id",
            "mention_count",
            "seller_type",
            *PARTITION_KEYS
        )
    )
