"""Readers for the city and product lookup tables, exported by the shop as headerless UTF-8 text."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.schemas import CITIES_SCHEMA, PRODUCTS_SCHEMA


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read space-separated ``city_id city_name area``, failing on malformed lines."""
    return spark.read.csv(
        path, schema=CITIES_SCHEMA, sep=" ", escape='"', mode="FAILFAST"
    )


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated ``product_id product_name seller_type``, failing on malformed lines."""
    return spark.read.csv(
        path, schema=PRODUCTS_SCHEMA, sep="\t", escape='"', mode="FAILFAST"
    )
