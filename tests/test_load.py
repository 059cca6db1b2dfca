from unittest import mock

from hourlake.folder import Folder
from hourlake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from hourlake.jobs.load import file_counts_table, load_logs, rejected_table
from hourlake.jobs.merge import backfill, compute_covering_ranges, merge_new_events
from hourlake.sources.logs import read_logs
from tests.support.compare import (
    row_multiset,
    sorted_column_values,
    data_file_mtimes,
    local_table_path,
)
from tests.support.faults import crashing, into_the_ledger
from tests.support.rows import NOON_MS, lake_row, make_lake_df, make_log_line, write_log


def test_load_keeps_duplicate_lines_and_is_idempotent(lake, logs):
    write_log(
        logs / "a.txt",
        make_log_line(),
        make_log_line(),
        "\t" * 13,
        make_log_line("soon"),
    )

    load_logs(str(logs), lake)

    assert load_logs(str(logs), lake) == 0
    assert sorted_column_values(lake.read(), "dt") == [
        "1677-09-21",
        "2024-03-05",
        "2024-03-05",
    ]
    rejected_df = rejected_table(lake).read().drop("file_path")
    assert rejected_df.collect() == [("a.txt", 3, "too_many_fields", "\t" * 13)]


def test_load_does_not_read_manifests_of_previous_loads(lake, logs):
    write_log(logs / "a.txt", make_log_line())
    load_logs(str(logs), lake)

    with mock.patch.object(Folder, "read_text") as mock_read_text:
        assert load_logs(str(logs), lake) == 0
    mock_read_text.assert_not_called()


def test_interrupted_load_completes_before_loading_new_files(lake, logs):
    write_log(logs / "a.txt", make_log_line(user_id=1))
    write_log(logs / "b.txt", make_log_line(user_id=2))
    with crashing(lake.folder, "move", into_the_ledger):
        load_logs(str(logs), lake, files_per_commit=1)
    write_log(logs / "c.txt", make_log_line(user_id=3))

    load_logs(str(logs), lake)

    assert sorted_column_values(lake.read(), "user_id") == [1, 2, 3]
    assert sorted_column_values(file_counts_table(lake).read(), "file_name") == [
        "a.txt",
        "b.txt",
        "c.txt",
    ]


def test_backfill_adds_missing_events_once_without_rewriting_other_partitions(
    spark, lake, logs
):
    write_log(
        logs / "a.txt",
        make_log_line("2024-03-05 11:00:00"),
        make_log_line("2024-03-05 11:00:00"),
    )
    load_logs(str(logs), lake)
    mtimes_before = data_file_mtimes(lake)
    write_log(logs / "b.txt", make_log_line(), make_log_line())

    rows_added = [
        backfill(read_logs(spark, str(logs)), lake).rows_added for _ in range(2)
    ]

    assert rows_added == [1, 0]
    assert sorted_column_values(lake.read(), "hr") == ["11", "11", "12"]
    assert data_file_mtimes(lake, "dt=*/hr=11") == mtimes_before
    assert len(lake.marked_hours()) == 2


def test_merge_skips_mispartitioned_and_null_time_duplicates_but_keeps_sentinel_rows(
    spark, lake
):
    lake.append(make_lake_df(spark, lake_row(NOON_MS, hr="20"), lake_row(None)))
    new_rows = [
        lake_row(city_id=-1),
        lake_row(search_keyword=""),
        lake_row(NOON_MS + HOUR_MS),
    ]

    commit = merge_new_events(
        make_lake_df(spark, lake_row(NOON_MS), lake_row(None), *new_rows), lake
    )

    assert row_multiset(lake.read_files(commit.added)) == row_multiset(
        make_lake_df(spark, *new_rows)
    )


def test_merge_prunes_files_outside_event_time_range(spark, lake):
    out_of_range_rows = [
        *map(lake_row, [NOON_MS + MINUTE_MS, NOON_MS - DAY_MS, None]),
        lake_row(0, hr="05"),
    ]
    out_of_range_files = lake.append(make_lake_df(spark, *out_of_range_rows)).added
    merge_new_events(make_lake_df(spark, lake_row()), lake)
    for file in out_of_range_files:
        (local_table_path(lake) / file.path).write_bytes(
            b"damaged on purpose, so that opening it fails"
        )

    commit = merge_new_events(
        make_lake_df(spark, lake_row(), lake_row(user_id=2)), lake
    )

    assert commit.rows_added == 1


def test_merge_detects_duplicates_mispartitioned_by_legacy_writer(spark, lake):
    make_lake_df(spark, lake_row(hr="20")).write.partitionBy("dt", "hr").parquet(
        lake.folder.root
    )

    assert merge_new_events(make_lake_df(spark, lake_row()), lake).rows_added == 0


def test_covering_ranges_split_at_largest_gaps():
    time_ranges = [(100, 110), (0, 5), (7, 9), (50, 60), (61, 62)]

    assert compute_covering_ranges(time_ranges, most=3) == [
        (0, 9),
        (50, 62),
        (100, 110),
    ]
    assert compute_covering_ranges(time_ranges, most=1) == [(0, 110)]
    assert compute_covering_ranges([], most=3) == []
