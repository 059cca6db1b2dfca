"""Tests that compare approximate aggregations and samples with exact results."""

import bisect
import math

import pytest

from hourlake.audits.lateness import estimate_delay_quantiles
from hourlake.plans import audits, reports
from hourlake.plans.sql import expand_template
from hourlake.reports.users import estimate_active_users, daily_user_sketches
from tests.support.compare import row_multiset, run_sql
from tests.support.rows import (
    NOON_MS,
    lake_row,
    make_lake_df,
    make_message,
    make_messages_df,
)
from tests.support.session import sample_tables_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_tables) -> str:
    return odd_tables if request.param == "odd" else sample_tables_dir("sf0.1")


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """WITH days AS (SELECT epoch_ms(action_time_ms)::DATE AS day, user_id, count(*) AS n
                         FROM user_actions WHERE user_id >= 0 AND action_time_ms >= 0 GROUP BY ALL)
           SELECT day::VARCHAR, sum(n), count(*),
                  (SELECT count(DISTINCT user_id) FROM days AS week
                   WHERE week.day BETWEEN today.day - 6 AND today.day)
           FROM days AS today GROUP BY day ORDER BY day""",
    ).fetchall()

    estimates = sorted(reports.approx_active_users(spark, data_dir).collect())

    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_separate_sketches_for_same_day_are_merged(spark):
    first_batch, second_batch = (
        [lake_row(user_id=user) for user in users] for users in ([1, 2], [2, 3])
    )
    sketches = [
        daily_user_sketches(make_lake_df(spark, *rows))
        for rows in (first_batch, second_batch)
    ]

    assert estimate_active_users(sketches[0].union(sketches[1])).collect() == [
        ("2024-03-05", 4, 3, 3)
    ]


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    hourly_delays_sql = """SELECT strftime(epoch_ms(sent_ms), '%Y-%m-%d %H'),
                        list_sort(list(sent_ms - action_time))
                 FROM {{valid_messages}} WHERE action_time >= 0 GROUP BY 1"""
    delays_by_hour = dict(
        run_sql(data_dir, expand_template(hourly_delays_sql)).fetchall()
    )

    hourly_quantiles = audits.approx_delay_quantiles(spark, data_dir).collect()

    assert len(hourly_quantiles) == len(delays_by_hour)
    for dt, hr, count, *estimates in hourly_quantiles:
        delays = delays_by_hour[f"{dt} {hr}"]
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, delay in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect.bisect_left(delays, delay) + 1, bisect.bisect(delays, delay) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_delay_quantiles_preserve_precision_for_nanosecond_timestamps(spark):
    time_ns = 1710115199648256789
    messages_df = make_messages_df(
        spark, [make_message(time_ns), make_message(time_ns), make_message(NOON_MS - 5)]
    )

    assert estimate_delay_quantiles(messages_df).collect() == [
        ("2024-03-05", "12", 3, -1710113490008256789, 5, 5)
    ]


def test_hot_keys_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT name, value, count(*) / (SELECT count(*) FROM user_actions), count(*)
           FROM (SELECT COLUMNS(*)::VARCHAR FROM user_actions)
           UNPIVOT (value FOR name IN (user_id, session_id, click_product_id, search_keyword))
           GROUP BY ALL""",
    ).fetchall()

    hot_keys = audits.approx_hot_keys(spark, data_dir).collect()

    estimated_counts = {(column, key): count for column, key, count in hot_keys}
    assert {
        row[:2] for row in exact_counts if row[2] >= 0.005
    } <= estimated_counts.keys()
    assert estimated_counts.keys() <= {
        row[:2] for row in exact_counts if row[2] >= 0.003
    }
    for column, key, share, count in exact_counts:
        assert (
            abs(estimated_counts.get((column, key), count) - count)
            <= 0.002 * count / share
        )


def test_sample_keeps_whole_sessions_and_grows_with_fraction(spark, data_dir):
    session_sizes_sql = "SELECT session_id, count(*) FROM user_actions WHERE session_id <> '' GROUP BY 1"
    session_sizes = {
        (session,): count
        for session, count in run_sql(data_dir, session_sizes_sql).fetchall()
    }

    def sample(**options):
        return row_multiset(
            reports.sample_whole_sessions(spark, data_dir, **options), "session_id"
        )

    assert sample().items() <= sample(share=0.5).items() <= session_sizes.items()
    assert abs(len(sample()) - 0.1 * len(session_sizes)) <= 1 + 1.5 * math.sqrt(
        len(session_sizes)
    )
    assert sample(share=0.5, seed=1) != sample(share=0.5)
    assert sample(share=1) == session_sizes
