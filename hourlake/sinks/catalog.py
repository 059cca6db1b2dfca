"""Catalog registration of sources and lakes for SQL-based ingestion."""

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.folder import Folder
from hourlake.functions.clock import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from hourlake.schemas import WIRE_SCHEMA, AddedFields, require_schema
from hourlake.session import session_with_settings
from hourlake.sinks.commits import Commit, new_commit_id
from hourlake.sinks.lake import NULL_PARTITION, Lake
from hourlake.sinks.sizing import PARTITION_BUCKETS, write_settings

# The SQL equivalent of ``to_lake_rows``. Epoch arithmetic avoids depending on the session time zone.
_LAKE_ROWS_SQL = """
    SELECT {hint} user_id, session_id, page_id, action_time AS action_time_ms, search_keyword,
           click_category_id, click_product_id, order_category_ids, order_product_ids,
           pay_category_ids, pay_product_ids, city_id, {added}
           STRING(date_from_unix_date(INT(floor(seconds / 86400)))) AS dt,
           lpad(STRING(pmod(seconds, 86400) div 3600), 2, '0') AS hr
    FROM (
        SELECT *, if(action_time BETWEEN {first} AND {last}, action_time div 1000, NULL) AS seconds
        FROM {source}
    )
"""


def register_source(actions: DataFrame, name: str, added: AddedFields = ()) -> None:
    """Register typed actions, batch or streaming, as a temporary view with a ``proc_time`` column."""
    require_schema(actions, StructType([*WIRE_SCHEMA, *added]))
    actions.withColumn("proc_time", F.current_timestamp()).createOrReplaceTempView(name)


def lake_rows_query(source: str, hint: str = "", added: AddedFields = ()) -> str:
    """Build the ``SELECT`` that converts a registered batch or streaming source to lake rows."""
    added_columns = "".join(f"`{field.name}`, " for field in added)
    time_bounds = {"first": MIN_TIMESTAMP_MS, "last": MAX_TIMESTAMP_MS}
    return _LAKE_ROWS_SQL.format(
        source=source, hint=hint, added=added_columns, **time_bounds
    )


def ingest_statement(source: str, sink: str) -> str:
    """Build the ``INSERT`` that loads a registered source into a registered lake."""
    hint = f"/*+ REBALANCE({PARTITION_BUCKETS}, dt, hr) */"
    return f"INSERT INTO {sink} {lake_rows_query(source, hint)}"


class CatalogLake:
    """A lake registered as an external, partitioned table in the session catalog."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.name = name
        self.spark = lake.spark
        lake.folder.make()
        self._create(name, lake.folder.root)
        if (location := self._registered_location()) != lake.folder.root:
            raise ValueError(f"the name {name} is taken by the table at {location}")
        if new_fields := [
            field
            for field in lake.added_fields
            if field.name not in self.read().columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        require_schema(self.read(), lake.schema)
        self.refresh()

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def refresh(self) -> None:
        """Sync the catalog with partitions that other jobs have added or dropped."""
        no_stats_session = session_with_settings(
            self.spark, {"spark.sql.hive.gatherFastStats": "false"}
        )
        no_stats_session.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def insert(self, statement: str, commit_id: str | None = None) -> Commit:
        """Run an ``INSERT INTO`` this table as a lake commit. Idempotent for a given ``commit_id``.

        The statement writes to a staging table with the same schema, whose files then go through
        the normal commit protocol. Columns are resolved by position. The statement is rejected if
        the column count is wrong or a cast could lose data.
        """
        insert_pattern = (
            rf"(?i)(\bINSERT\s+INTO\s+(?:TABLE\s+)?){re.escape(self.name)}(?![\w.])"
        )
        staging_table = f"staging_{uuid.uuid4().hex}"
        staging_sql, match_count = re.subn(
            insert_pattern, rf"\g<1>{staging_table}", statement
        )
        if match_count != 1:
            raise ValueError(f"the statement must be one INSERT INTO {self.name}")
        settings = write_settings(self.lake.partition_keys, self.lake.max_file_bytes)
        session = session_with_settings(
            self.spark, settings | {"spark.sql.storeAssignmentPolicy": "STRICT"}
        )

        def write_to_staging(location: str) -> None:
            Folder(self.spark, location).make()
            self._create(staging_table, location)
            try:
                session.sql(staging_sql)
            finally:
                self.spark.sql(f"DROP TABLE {staging_table}")

        return self._show(
            self.lake.append_by(write_to_staging, commit_id or new_commit_id("insert"))
        )

    def append(self, df: DataFrame, commit_id: str | None = None) -> Commit:
        """Append ``df`` with ``Lake.append`` and register the written partitions in the catalog."""
        return self._show(self.lake.append(df, commit_id))

    def unregister(self) -> None:
        """Drop the table from the catalog. It is external, so its data files are kept."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _registered_location(self) -> str:
        table_metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        location = (
            table_metadata.filter(F.col("col_name") == "Location").first().data_type
        )
        return Folder(self.spark, location).root

    def _create(self, name: str, location: str) -> None:
        options = {**self.lake.folder.writer_options, "path": location}
        options_sql = ", ".join(
            f"{_sql_literal(key)} {_sql_literal(value)}"
            for key, value in options.items()
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.lake.schema.toDDL()}) USING parquet
                PARTITIONED BY (dt, hr) OPTIONS ({options_sql})"""
        )

    def _show(self, commit: Commit) -> Commit:
        """Register the partitions written by ``commit`` in the catalog."""
        if partitions := {file.partition for file in commit.added}:
            specs = (
                f"PARTITION (dt = {_sql_literal(dt)}, hr = {_sql_literal(hr)})"
                for dt, hr in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        return commit


def _sql_literal(text: str | None) -> str:
    """Quote ``text`` as a SQL string literal, mapping ``None`` to the null partition name."""
    escaped = (
        (NULL_PARTITION if text is None else text)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"'{escaped}'"
