"""Helpers for inspecting and comparing test results."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hourlake.operators.frames import create_small_dataframe
from hourlake.schemas import STRING, build_schema
from hourlake.sinks.table import ParquetTable
from hourlake.sources.tables import TABLES, table_path


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    inputs: Iterable,
    input_type: DataType = STRING,
) -> dict:
    """Evaluate a column expression and return a mapping from each input to its result."""
    df = create_small_dataframe(
        spark, ([value] for value in inputs), build_schema(input=input_type)
    )
    # Force a shuffle so executors run the generated code, as they would for real data.
    return dict(df.repartition(1).select("input", expression(F.col("input"))).collect())


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    values = (row[0] for row in df.select(column).collect())
    return sorted(values, key=lambda value: (value is not None, value))


def local_table_path(table: ParquetTable) -> Path:
    return Path(table.folder.root.removeprefix("file:"))


def data_file_mtimes(
    table: ParquetTable, pattern: str = "dt=*/hr=*"
) -> dict[Path, int]:
    """Map each Parquet file in the matching partitions to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in local_table_path(table).glob(f"{pattern}/*.parquet")
    }


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 4})
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(statement)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame matches the SQL result's schema and rows, ignoring row order."""
    assert_same_table(
        actual_df.toArrow(), run_sql(data_dir, statement).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and multiset of rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _rounded_row_multiset(actual)
    expected_rows = _rounded_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (extra.most_common(3), missing.most_common(3))


def _rounded_row_multiset(table: pa.Table) -> Counter:
    def round_floats(row: Sequence) -> tuple:
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    return Counter(round_floats(row.values()) for row in table.to_pylist())
