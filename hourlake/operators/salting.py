"""Salted joins that stay parallel under key skew.

The rows of a hot key are distributed over several values of a ``salt`` column, and the few matching
rows on the other side are replicated for each salt. No row is dropped, and other keys use one salt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.frames import is_broadcastable
from hourlake.session import cut_lineage

ROWS_PER_SALT = 100_000
# Only this many of the largest keys are salted, which bounds the broadcast size. Each remaining key
# has less than a ten-thousandth of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000


def key_totals(rows: DataFrame, keys: Sequence[str], *totals: Column) -> DataFrame:
    """Compute the row count (``key_rows``) and the given aggregates per key."""
    return rows.groupBy(*keys).agg(F.count("*").alias("key_rows"), *totals)


def required_salt_count() -> Column:
    """Return the number of ``salts`` that a key needs for its ``key_rows``."""
    return F.ceil(F.col("key_rows") / ROWS_PER_SALT).cast("int").alias("salts")


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both sides of a join, replicating each ``lookup`` row for every salt of its key.

    ``sizes`` is the ``key_totals`` of ``rows``. A row's salt is derived from its partition id, so
    duplicate rows are spread out too, and a retried task assigns the same salts.
    """
    row_count = F.col("key_rows")
    hot_keys = F.broadcast(
        sizes.filter(row_count > ROWS_PER_SALT)
        .orderBy(row_count.desc(), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, required_salt_count())
    )
    salt_count = F.coalesce("salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").select(
            *df.columns, salt.alias("salt")
        )

    return (
        with_salt(rows, F.spark_partition_id() % salt_count),
        with_salt(lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join of ``rows`` with ``lookup``, which has only a few rows per key."""
    rows, lookup = salt_hot_keys(rows, lookup, keys, sizes)
    return rows.join(lookup, [*keys, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], max_lookup_rows: int
) -> DataFrame:
    """Left join a narrow ``lookup``: broadcast if ``max_lookup_rows`` allows it, otherwise salted."""
    if is_broadcastable(max_lookup_rows):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(rows, lookup, keys, key_totals(rows, keys), "left")


def with_key_totals(rows: DataFrame, keys: Sequence[str], *totals: Column) -> DataFrame:
    """Add each key's ``key_totals`` to its rows, like a window aggregate. Keys must not be null."""
    by_key = cut_lineage(key_totals(rows, keys, *totals))
    return salted_join(rows, by_key, keys, sizes=by_key)
