import pyarrow.parquet as pq
import pytest

from hourlake.audits.partitions import audit_ledger
from hourlake.functions.clock import HOUR_MS
from hourlake.jobs.compaction import compact
from hourlake.jobs.erasure import erase_users
from hourlake.jobs.quarantine import quarantine_table, repair_quarantine
from tests.support.compare import (
    row_multiset,
    sorted_column_values,
    data_file_mtimes,
    local_table_path,
)
from tests.support.faults import crashing
from tests.support.rows import (
    NOON_MS,
    lake_row,
    make_lake_df,
    make_message,
    make_messages_df,
)

NEXT_HOUR_MS = NOON_MS + HOUR_MS
ERASED_ROWS = [
    *(
        lake_row(NOON_MS, user_id=7, session_id=session_id)
        for session_id in ("x", "x", "", None)
    ),
    lake_row(NEXT_HOUR_MS, user_id=-1, session_id="x"),
    lake_row(NEXT_HOUR_MS, user_id=None, session_id="x"),
]
RETAINED_ROWS = [
    lake_row(NEXT_HOUR_MS, user_id=8, session_id="x"),
    *(
        lake_row(NEXT_HOUR_MS, user_id=-1, session_id=session_id)
        for session_id in ("X", "", None)
    ),
    lake_row(None, user_id=8),
]


@pytest.fixture
def stored(spark, lake):
    lake.append(make_lake_df(spark, *ERASED_ROWS, *RETAINED_ROWS))
    return lake


@pytest.mark.parametrize("list_length", ["short", "long"])
def test_erases_account_and_anonymous_rows_in_its_sessions(
    spark, stored, request, list_length
):
    if list_length == "long":
        request.getfixturevalue("everything_is_large")
    unaffected_mtimes = data_file_mtimes(stored, "dt=__*/hr=*")

    report_df = erase_users(stored, [7, 7, 9])

    assert set(row_multiset(report_df.drop("dt"))) == {
        ("12", 4, 4, 0),
        ("13", 6, 0, 2),
        (None, 1, 0, 0),
    }
    assert row_multiset(stored.read()) == row_multiset(
        make_lake_df(spark, *RETAINED_ROWS)
    )
    assert set(stored.partitions()) == {("2024-03-05", "13"), (None, None)}
    assert data_file_mtimes(stored, "dt=__*/hr=*") == unaffected_mtimes
    assert all(sorted_column_values(audit_ledger(stored), "sound"))


def test_resumed_erasure_recovers_sessions_of_already_erased_rows(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("hourlake.sinks.lake.FILES_PER_COMMIT", 1)
    with crashing(stored, "replace", lambda files, *_: files[0].partition[1] == "13"):
        erase_users(stored, [7])
    assert 7 not in sorted_column_values(stored.read(), "user_id")

    erase_users(stored, [7])
    mtimes = data_file_mtimes(stored)
    erase_users(stored, [7])

    assert (
        row_multiset(stored.read()) == row_multiset(make_lake_df(spark, *RETAINED_ROWS))
        and data_file_mtimes(stored) == mtimes
    )


def test_erased_rows_are_purged_from_all_parquet_files(spark, stored):
    # Synthetic message with a quoted number, so that it needs repair.
    quarantine_table(stored).append(
        make_messages_df(spark, [make_message(user_id="7")])
    )
    repair_quarantine(stored)
    compact(stored)

    erase_users(stored, [7])

    arrow_tables = (
        pq.ParquetFile(path).read()
        for path in local_table_path(stored).glob("**/*.parquet")
    )
    assert {
        user_id for table in arrow_tables for user_id in table["user_id"].to_pylist()
    } == {-1, 8}
