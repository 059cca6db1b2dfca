"""DataFrame helpers for partitioning, broadcasting, caching and expression evaluation."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# With a few numeric columns per row, this keeps the broadcast hash table well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000
# The equivalent limit for tables with string columns, measured by file size.
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024

_NARROW_ROWS_PER_TASK = 100_000
_MERGE_GROUPS = 256


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating the expression only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    which would reparse a message for each condition on it. Catalyst does not push these filters
    below a generator.
    """
    return rows.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks to use for iterative processing of narrow rows."""
    return max(math.ceil(row_count / _NARROW_ROWS_PER_TASK), 1)


def merge_group_key() -> Column:
    """Return a grouping key for merging sketches in two levels, limiting fan-in per task."""
    return F.spark_partition_id() % _MERGE_GROUPS


def is_broadcastable(row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows fit within the broadcast limit."""
    return row_count <= BROADCAST_ROW_LIMIT


def broadcast_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return F.broadcast(rows) if is_broadcastable(row_count) else rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is within the broadcast limit."""
    return (
        F.broadcast(table)
        if estimate_size_bytes(table) <= BROADCAST_BYTE_LIMIT
        else table
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side job metadata, such as one row per partition."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
