"""Top-N selection without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so a large group costs no more to
    shuffle than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def top(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows overall, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
