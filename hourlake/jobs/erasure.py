"""Erasure of accounts from the lake, for deletion requests or to purge bot traffic.

Files containing erased rows are moved out of the table to the lake's sibling ``retired``
directory. A deletion request is complete only once the storage retention policy deletes them.
Unparsed text, such as quarantined data, is not searched.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import has_user
from hourlake.jobs.quarantine import repairs_table
from hourlake.operators.frames import create_small_dataframe
from hourlake.operators.salting import lookup_join
from hourlake.schemas import BIGINT, INT, STRING, build_schema
from hourlake.session import cut_lineage, new_work_dir
from hourlake.sinks.commits import DataFile
from hourlake.sinks.lake import Lake
from hourlake.sinks.table import ParquetTable

ERASURE_COUNTS_SCHEMA = build_schema(
    dt=STRING, hr=STRING, rows_before=BIGINT, account_rows=BIGINT, anonymous_rows=BIGINT
)

_SESSIONS_SCHEMA = build_schema(user_id=INT, session_id=STRING)


def erase_users(lake: Lake, accounts: DataFrame | Iterable[int]) -> DataFrame:
    """Erase all rows for the given accounts, plus anonymous rows in any of their sessions.

    ``accounts`` is an iterable of user ids or a DataFrame of any size with a ``user_id`` column.
    Only affected partitions are rewritten. Returns ``rows_before`` and the erased ``account_rows``
    and ``anonymous_rows`` counts per hourly partition. Rerunning an interrupted job with the same
    accounts produces the same table.
    """
    if not isinstance(accounts, DataFrame):
        accounts = create_small_dataframe(
            lake.spark, ([user_id] for user_id in accounts), build_schema(user_id=INT)
        )
    accounts = cut_lineage(
        accounts.select("user_id", F.lit(True).alias("of_account")).distinct()
    )
    account_count = accounts.count()

    def flag_account_rows(df: DataFrame) -> DataFrame:
        return lookup_join(df, accounts, ["user_id"], account_count).fillna(
            False, "of_account"
        )

    sessions_df = cut_lineage(
        _snapshot_account_sessions(flag_account_rows, lake).withColumn(
            "in_session", F.lit(True)
        )
    )
    session_count = sessions_df.count()

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        df = lookup_join(
            flag_account_rows(df), sessions_df, ["session_id"], session_count
        )
        is_signed_in = F.col("of_account") | F.coalesce(has_user(), F.lit(False))
        return df.withColumn(
            "anonymous", F.col("in_session").isNotNull() & ~is_signed_in
        )

    report = ParquetTable(
        lake.spark, new_work_dir(lake.spark, "erased"), ERASURE_COUNTS_SCHEMA
    )
    for files in lake.file_batches():
        report.append(
            create_small_dataframe(
                lake.spark, _erase(lake, files, flag_for_erasure), ERASURE_COUNTS_SCHEMA
            )
        )
    repairs = repairs_table(lake)
    if files := repairs.files():
        _erase(repairs, files, flag_for_erasure)
    return report.read()


def _snapshot_account_sessions(
    flag_account_rows: Callable[[DataFrame], DataFrame], lake: Lake
) -> DataFrame:
    """Save and return the accounts' session ids, since erasure removes the rows identifying them."""
    sessions_table = ParquetTable(
        lake.spark, lake.folder.uri(f"{lake.retired}/erased_sessions"), _SESSIONS_SCHEMA
    )
    lake.recover()
    sessions_table.recover()
    account_rows_df = flag_account_rows(lake.read()).filter(
        F.col("of_account") & (F.col("session_id") != "")
    )
    sessions_table.append(account_rows_df.select(*_SESSIONS_SCHEMA.names).distinct())
    return (
        flag_account_rows(sessions_table.read())
        .filter("of_account")
        .select("session_id")
        .distinct()
    )


def _erase(
    table: ParquetTable,
    files: Sequence[DataFile],
    flag_for_erasure: Callable[[DataFrame], DataFrame],
) -> list[tuple]:
    """Rewrite the affected partitions in ``files`` and return counts for every partition read."""
    by_partition = flag_for_erasure(table.read_files(files)).groupBy(
        *table.partition_keys
    )
    counts = by_partition.agg(
        F.count("*"), *map(F.count_if, ("of_account", "anonymous"))
    ).collect()
    retained_counts = {
        tuple(partition): rows_before - account_rows - anonymous_rows
        for *partition, rows_before, account_rows, anonymous_rows in counts
        if account_rows + anonymous_rows
    }
    if affected_files := [file for file in files if file.partition in retained_counts]:
        retained_df = flag_for_erasure(table.read_files(affected_files)).filter(
            "NOT (of_account OR anonymous)"
        )
        retained_df = table.balanced(retained_df.select(*table.schema.names))
        table.replace(
            affected_files, retained_df, sum(retained_counts.values()), "erase"
        )
    return counts
