"""Helpers for building synthetic test documents."""

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourlake.llm.tables import CORPUS_TABLES
from hourlake.operators.frames import create_small_dataframe
from hourlake.sources.tables import table_path
from tests.support.compare import assert_same_table

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "key document words size count score spans part before fingerprint salt".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "İSTANBUL ǅ \U0001f600 a b\x0bc\r\nd\x00e",
]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, padding short rows with nulls."""
    schema = StructType.fromDDL(CORPUS_TABLES[name])
    return create_small_dataframe(
        spark, ([*row, *[None] * (len(schema) - len(row))] for row in rows), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES})


def preserves_clashing_columns(df: DataFrame) -> bool:
    return df.select(*INTERNAL_COLUMN_NAMES).distinct().collect() == [
        ("mine",) * len(INTERNAL_COLUMN_NAMES)
    ]


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random deletions, insertions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def capture_physical_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Return the physical plans that ``action`` executes, including intermediate materializations."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(index) for index in range(executions.size())]

    def get_last_execution_id() -> int:
        return max(
            (execution.executionId() for execution in get_recent_executions(1)),
            default=-1,
        )

    baseline_id = get_last_execution_id()
    action()
    return "\n".join(
        execution.physicalPlanDescription()
        for execution in get_recent_executions(get_last_execution_id() - baseline_id)
    )


def write_corpus(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet. Tables with no rows provided are written empty."""
    for name, ddl in CORPUS_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query's result on the query's columns."""
    connection = duckdb.connect(config={"threads": 4})
    for name in CORPUS_TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    expected = connection.sql(query).to_arrow_table()
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)
