"""Tests for streaming views with out-of-order input and a restart between batches."""

from unittest import mock

import pytest

from hourlake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from hourlake.jobs.maintenance import expire_partitions
from hourlake.schemas import CITIES_SCHEMA, PRODUCTS_SCHEMA, WIRE_SCHEMA
from hourlake.sources.files import stream_parquet
from hourlake.streaming.hourly import HourlyAudience, HourlyCounts
from hourlake.streaming.runner import AVAILABLE_NOW
from hourlake.streaming.views import AreaClicks, OrderPayments, UserStates, UserVisits
from tests.support.compare import row_multiset, sorted_column_values, data_file_mtimes
from tests.support.faults import crashing, into_the_ledger
from tests.support.rows import NOON_MS, action, make_df, lake_row, make_lake_df

HALF_HOUR_MS = 30 * MINUTE_MS


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "view")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends actions to the source and runs a view on all available data."""
    source_dir = str(tmp_path / "inbox")

    def run(view, *actions):
        make_df(spark, WIRE_SCHEMA, actions).write.parquet(source_dir, mode="append")
        view.follow(
            stream_parquet(spark, source_dir, WIRE_SCHEMA), AVAILABLE_NOW
        ).awaitTermination()

    return run


def make_order(action_time, product_ids="1", **fields):
    return action(action_time, order_product_ids=product_ids, **fields)


def make_payment(action_time, product_ids="1", **fields):
    return action(action_time, pay_product_ids=product_ids, **fields)


def test_older_action_does_not_overwrite_latest_user_state(spark, root, feed):
    view = UserStates(spark, root)

    feed(
        view,
        action(20, page_id=2, session_id=None),
        action(20, page_id=None, city_id=9),
    )
    feed(view, action(10, page_id=7, city_id=7), action(-1), action(30, user_id=-1))

    assert view.read().collect() == [(1, 3, 10, 20, None, 2, None)]


@pytest.mark.parametrize("view_type", [UserStates, HourlyCounts])
def test_replayed_batch_is_counted_once(spark, root, feed, view_type):
    view = view_type(spark, root)
    with crashing(view.table.versions.folder, "move", into_the_ledger):
        feed(view, action(), action())

    feed(view, action())

    assert sorted_column_values(view.read(), "row_count") == [3]


def test_compaction_drops_stale_versions_and_preserves_result(spark, root, feed):
    view = UserStates(spark, root)
    view.table.fold_every = 1

    feed(view, action(user_id=1), action(user_id=2))
    feed(view, action(user_id=1))

    assert sorted_column_values(view.read(), "row_count") == [1, 2]
    assert view.table.versions.read().count() == 2


def test_compaction_skips_unchanged_daily_partitions(spark, root, feed):
    view = UserVisits(spark, root)
    view.table.fold_every = 2
    feed(view, action(0), action(DAY_MS))
    first_day_mtimes = data_file_mtimes(view.table.versions, "part=0")

    feed(view, action(DAY_MS + 1))

    assert sorted_column_values(view.table.versions.read(), "row_count") == [1, 2]
    assert data_file_mtimes(view.table.versions, "part=0") == first_day_mtimes != {}


def test_late_action_merges_two_visits(spark, root, feed):
    view = UserVisits(spark, root)

    feed(view, action(0), make_order(2 * HALF_HOUR_MS), action(3 * HALF_HOUR_MS + 1))
    assert view.read().count() == 3
    feed(view, action(HALF_HOUR_MS))

    assert sorted(view.read().collect()) == [
        (1, 0, 2 * HALF_HOUR_MS, 3, 1),
        (1, 3 * HALF_HOUR_MS + 1, 3 * HALF_HOUR_MS + 1, 1, 0),
    ]


def test_order_matches_earliest_payment_within_deadline(spark, root, feed):
    view = OrderPayments(spark, root)
    first_batch_payments = [make_payment(5 + HALF_HOUR_MS), make_payment(99, "4")]
    unmatched_payments = [
        make_payment(4, "2"),
        make_payment(6, " 2"),
        make_payment(6, "2", session_id="S"),
    ]

    feed(
        view,
        make_order(5, "2"),
        make_order(0, "3"),
        make_order(8, "4"),
        *first_batch_payments
    )
    feed(
        view,
        make_order(4),
        make_order(5),
        make_order(5),
        make_order(6),
        make_payment(8, "4"),
        *unmatched_payments
    )

    assert row_multiset(view.read().drop("session_id")) == dict.fromkeys(
        [
            (4, "1", None),
            (5, "1", 5 + HALF_HOUR_MS),
            (6, "1", 5 + HALF_HOUR_MS),
            (5, "2", None),
            (0, "3", None),
            (8, "4", 8),
        ],
        1,
    )


def test_click_counts_in_four_sliding_windows_even_for_unknown_product(
    spark, root, feed
):
    cities_df = make_df(spark, CITIES_SCHEMA, [{"city_id": 1, "area": "north"}])
    view = AreaClicks(spark, root, cities_df, make_df(spark, PRODUCTS_SCHEMA, []))
    slide_ms = 15 * MINUTE_MS

    feed(
        view,
        action(slide_ms, click_product_id=0, city_id=1),
        action(0, click_product_id=-1),
    )
    feed(view, action(slide_ms - 1, click_product_id=0, city_id=1))

    counts = {-3: 1, -2: 2, -1: 2, 0: 2, 1: 1}
    expected = [
        (window_index * slide_ms, "north", None, count)
        for window_index, count in counts.items()
    ]
    assert sorted(view.read().collect()) == expected


def test_hourly_counts_bootstrap_from_lake_and_update_past_hours(spark, root, feed):
    view = HourlyCounts(spark, root)
    for _ in range(2):
        view.start_from(
            make_lake_df(spark, lake_row(), lake_row(None), lake_row(NOON_MS - HOUR_MS))
        )

    feed(view, action(NOON_MS + HOUR_MS), action(None, search_keyword=""))
    feed(view, make_order(NOON_MS, click_product_id=0))

    assert set(row_multiset(view.read().drop("dt"))) == {
        ("11", 1, 0, 0, 0, 0),
        ("12", 2, 0, 1, 1, 0),
        ("13", 1, 0, 0, 0, 0),
        (None, 2, 1, 0, 0, 0),
    }


def test_refresh_recomputes_only_hours_with_new_commits(spark, root, lake):
    summary = HourlyAudience(lake, root)
    lake.append(make_lake_df(spark, lake_row(), lake_row(NOON_MS - DAY_MS)))
    assert summary.refresh().count() == 2
    assert summary.refresh().isEmpty()

    lake.append(
        make_lake_df(
            spark, lake_row(session_id="t"), lake_row(user_id=-1, session_id="")
        )
    )
    with mock.patch.object(lake, "read_hours", wraps=lake.read_hours) as read_hours:
        assert summary.refresh().collect() == [("2024-03-05", "12", 3, 1, 2)]
    read_hours.assert_called_once_with([("2024-03-05", "12")])

    expire_partitions(lake, "2024-03-05")
    summary.refresh()
    assert summary.read().collect() == [("2024-03-05", "12", 3, 1, 2)]
