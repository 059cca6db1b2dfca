"""Tests that derived tables stay in sync with their source lake through bounded, crash-safe commits."""

import pytest

from hourlake.functions.clock import DAY_MS, HOUR_MS
from hourlake.jobs.derive import write_copy, write_in_zone
from hourlake.jobs.journal import FileJournal
from hourlake.jobs.maintenance import deduplicate, expire_partitions
from hourlake.sinks.lake import Lake
from tests.support.compare import row_multiset, sorted_column_values, data_file_mtimes
from tests.support.faults import crashing
from tests.support.rows import NOON_MS, lake_row, make_lake_df


@pytest.fixture
def derive(spark, lake, tmp_path, monkeypatch):
    """Provide a function that copies a lake with three hourly partitions, one file per commit."""
    monkeypatch.setattr("hourlake.jobs.derive.SOURCE_FILES_PER_COMMIT", 1)
    lake.append(
        make_lake_df(
            spark,
            *map(lake_row, [NOON_MS - DAY_MS, NOON_MS, NOON_MS, NOON_MS + HOUR_MS])
        )
    )
    return lambda: write_copy(spark, lake.folder.root, str(tmp_path / "copy"))


def test_rerun_appends_new_and_late_rows_exactly_once(spark, lake, derive):
    mtimes_before = data_file_mtimes(derive())
    lake.append(
        make_lake_df(spark, lake_row(NOON_MS - DAY_MS), lake_row(NOON_MS + DAY_MS))
    )

    derive()
    derived_lake = derive()

    assert row_multiset(derived_lake.read()) == row_multiset(lake.read())
    assert (
        mtimes_before.items() < data_file_mtimes(derived_lake).items()
        and len(derived_lake.commit_ids()) == 5
    )


@pytest.mark.parametrize("owner, method", [(Lake, "append"), (FileJournal, "finish")])
def test_resumes_after_mid_run_crash(lake, derive, owner, method):
    should_crash = iter([False, True])
    with crashing(owner, method, lambda *_: next(should_crash)):
        derive()

    assert row_multiset(derive().read()) == row_multiset(lake.read())


def test_propagates_source_rewrites_and_expirations(lake, derive):
    unaffected_mtimes = data_file_mtimes(derive(), "dt=*/hr=13")
    deduplicate(lake)
    expire_partitions(lake, "2024-03-05")
    with crashing(FileJournal, "forget"):
        derive()

    derived_lake = derive()

    assert sorted_column_values(derived_lake.read(), "action_time_ms") == [
        NOON_MS,
        NOON_MS + HOUR_MS,
    ]
    assert data_file_mtimes(derived_lake, "dt=*/hr=13") == unaffected_mtimes


def test_rejects_target_written_by_different_transformation(spark, lake, derive):
    with pytest.raises(ValueError, match="another table"):
        write_in_zone(spark, lake.folder.root, "Asia/Tokyo", derive().folder.root)
