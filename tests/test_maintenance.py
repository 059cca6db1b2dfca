from unittest import mock

import pytest

from hourlake.audits.partitions import summarize_compaction, audit_ledger
from hourlake.functions.clock import DAY_MS, HOUR_MS
from hourlake.jobs.compaction import compact, plan_merges
from hourlake.jobs.maintenance import deduplicate, expire_partitions, refile
from hourlake.jobs.quarantine import quarantine_table, repair_quarantine
from hourlake.sinks.commits import DataFile
from hourlake.sinks.lake import Hour, Lake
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


def passes_ledger_audit(lake: Lake) -> bool:
    return all(sorted_column_values(audit_ledger(lake), "sound"))


def before_old_files_leave(source: str, target: str) -> bool:
    return "/_retired/" in target


@pytest.fixture(params=["one commit", "a commit per hour"])
def any_batching(request, monkeypatch) -> None:
    if request.param == "a commit per hour":
        monkeypatch.setattr("hourlake.sinks.lake.FILES_PER_COMMIT", 1)


@pytest.fixture
def scattered(spark, lake) -> Lake:
    """Return a lake with three files in each of two partitions and one file in a third."""
    for user_id in (1, 1, 2):
        lake.append(
            make_lake_df(
                spark, lake_row(user_id=user_id), lake_row(None, user_id=user_id)
            )
        )
    lake.append(make_lake_df(spark, lake_row(NOON_MS + HOUR_MS)))
    return lake


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(scattered):
    rows_before = row_multiset(scattered.read())
    files_before = scattered.files()
    single_file_mtimes = data_file_mtimes(scattered, "dt=*/hr=13")

    compact(scattered)

    assert set(
        row_multiset(summarize_compaction(scattered, files_before).drop("dt"))
    ) == {
        ("12", 3, 2, 3, 1),
        ("13", 1, 1, 1, 1),
        (None, 3, 2, 3, 1),
    }
    assert row_multiset(scattered.read()) == rows_before and passes_ledger_audit(
        scattered
    )
    assert data_file_mtimes(scattered, "dt=*/hr=13") == single_file_mtimes
    assert compact(scattered) == []


def test_interrupted_compaction_can_be_retried(scattered):
    rows_before = row_multiset(scattered.read())
    with crashing(scattered.folder, "move", before_old_files_leave):
        compact(scattered)

    compact(scattered)

    assert (
        row_multiset(scattered.read()) == rows_before
        and len(data_file_mtimes(scattered)) == 3
    )


def test_compaction_respects_hour_range_and_files_per_commit(scattered, monkeypatch):
    monkeypatch.setattr("hourlake.jobs.compaction.FILES_PER_COMMIT", 2)
    noon = Hour.parse("2024-03-05T12")

    commit_ids = compact(scattered, between=(noon, noon))

    assert [len(scattered.finish(commit_id).retired) for commit_id in commit_ids] == [
        2,
        2,
    ]
    assert (
        len(data_file_mtimes(scattered, "dt=*/hr=12")) == 1
        and len(data_file_mtimes(scattered)) == 5
    )


def test_planned_merges_respect_partition_boundaries_and_size_limit():
    sizes_by_partition = {"a": [120, 10, 60, 30, 45, 40], "b": [5], "c": [50, 50]}
    files = [
        DataFile(f"{partition}/{index}", (partition,), rows=1, size=size)
        for partition in sizes_by_partition
        for index, size in enumerate(sizes_by_partition[partition])
    ]

    merges = plan_merges(files, max_bytes=100)

    assert [[file.size for file in merge] for merge in merges] == [
        [10, 30, 40],
        [50, 50],
    ]


def test_deduplication_rewrites_only_partitions_with_duplicates(
    spark, lake, any_batching
):
    near_duplicates = [
        lake_row(session_id="S"),
        lake_row(city_id=-1),
        lake_row(NOON_MS, hr="13"),
    ]
    lake.append(make_lake_df(spark, lake_row(), lake_row(None), *near_duplicates))
    lake.append(make_lake_df(spark, lake_row(), lake_row(), lake_row(None)))
    clean_partition_mtimes = data_file_mtimes(lake, "dt=*/hr=13")

    assert sorted_column_values(deduplicate(lake), "copy_count") == [2, 3]

    assert row_multiset(lake.read()) == row_multiset(
        make_lake_df(spark, lake_row(), lake_row(None), *near_duplicates)
    )
    assert data_file_mtimes(
        lake, "dt=*/hr=13"
    ) == clean_partition_mtimes and passes_ledger_audit(lake)
    mtimes_before_rerun = data_file_mtimes(lake)
    deduplicate(lake)
    assert data_file_mtimes(lake) == mtimes_before_rerun


def test_refile_moves_mispartitioned_rows_and_drops_empty_partitions(
    spark, lake, any_batching
):
    mispartitioned_rows = [
        lake_row(dt="2024-03-06"),
        lake_row(dt="2024-03-06"),
        lake_row(None, hr="01"),
    ]
    lake.append(make_lake_df(spark, *mispartitioned_rows, lake_row(NOON_MS + HOUR_MS)))
    clean_partition_mtimes = data_file_mtimes(lake, "dt=*/hr=13")

    assert set(row_multiset(refile(lake))) == {
        ("2024-03-06", "12", "2024-03-05", "12", 2),
        (None, "01", None, None, 1),
    }

    assert set(lake.partitions()) == {
        ("2024-03-05", "12"),
        ("2024-03-05", "13"),
        (None, None),
    }
    assert not lake.folder.exists("dt=2024-03-06")
    assert data_file_mtimes(
        lake, "dt=*/hr=13"
    ) == clean_partition_mtimes and passes_ledger_audit(lake)
    assert refile(lake).isEmpty()


def test_expiry_drops_only_partitions_before_cutoff(spark, lake, any_batching):
    lake.append(
        make_lake_df(spark, *map(lake_row, [NOON_MS - DAY_MS, -5000, NOON_MS, None]))
    )
    mtimes_before = data_file_mtimes(lake)

    assert expire_partitions(lake, "2024-03-05") == 2

    assert lake.folder.names() == ["dt=2024-03-05", "dt=__HIVE_DEFAULT_PARTITION__"]
    assert data_file_mtimes(
        lake
    ).items() < mtimes_before.items() and passes_ledger_audit(lake)
    assert (
        set(local_table_path(lake).glob("**/*.parquet"))
        == data_file_mtimes(lake).keys()
    )
    assert expire_partitions(lake, "2024-03-05") == 0


@pytest.mark.parametrize(
    "job, rows_left, files_left",
    [
        (compact, 6, 3),
        (deduplicate, 3, 3),
        (refile, 6, 3),
        (lambda lake: expire_partitions(lake, "2025-01-01"), 0, 0),
    ],
    ids=["compact", "deduplicate", "refile", "expire"],
)
def test_maintenance_lists_files_one_batch_at_a_time(
    spark, lake, monkeypatch, job, rows_left, files_left
):
    monkeypatch.setattr("hourlake.sinks.lake.FILES_PER_COMMIT", 2)
    for _ in range(2):
        lake.append(
            make_lake_df(spark, *(lake_row(hr=hour) for hour in ("01", "02", "03")))
        )
    mtimes_before = data_file_mtimes(lake)

    with mock.patch.object(lake, "files", wraps=lake.files) as files_spy:
        job(lake)

    assert files_spy.call_args_list == [
        mock.call([f"dt=2024-03-05/hr=0{n}"]) for n in (1, 2, 3)
    ]
    assert mtimes_before.keys().isdisjoint(data_file_mtimes(lake))
    assert (lake.read().count(), len(data_file_mtimes(lake))) == (rows_left, files_left)


def test_expiry_rejects_invalid_cutoff_date(lake):
    with pytest.raises(ValueError):
        expire_partitions(lake, "yesterday")


def test_repair_ingests_messages_once_and_keeps_unrepairable_in_quarantine(spark, lake):
    # Both messages are synthetic and intentionally malformed.
    malformed_df = make_messages_df(spark, [make_message(user_id="7"), '{"user_id": '])
    quarantine_table(lake).append(malformed_df)
    with crashing(lake, "append"):
        repair_quarantine(lake)
    quarantine_table(lake).append(malformed_df)

    repair_quarantine(lake)

    assert row_multiset(lake.read()) == row_multiset(
        make_lake_df(spark, lake_row(user_id=7))
    )
    assert sorted_column_values(quarantine_table(lake).read(), "value") == [
        '{"user_id": '
    ]
    assert repair_quarantine(lake).isEmpty() and lake.read().count() == 1
