"""Test model accuracy on the holdout period and check for data leakage."""

import re
from collections import Counter, defaultdict
from itertools import islice
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from hourlake.models.purchase import score_sessions
from hourlake.models.recommendations import recommend
from hourlake.models.segments import segment_users
from hourlake.models.volume import forecast_volume
from hourlake.plans import models
from hourlake.plans.working import user_actions
from hourlake.session import cut_lineage
from tests.support.compare import row_multiset, run_sql
from tests.support.rows import lake_row, make_lake_df
from tests.support.session import sample_tables_dir

CUTOFF_MS = epoch_ms(models.CUTOFF)


def clicks_by_user(data_dir: str, time_predicate: str) -> dict[int, set[int]]:
    clicks_sql = f"""SELECT user_id, list(DISTINCT click_product_id) FROM user_actions
                 WHERE user_id >= 0 AND click_product_id >= 0 AND action_time_ms {time_predicate}
                 GROUP BY user_id"""
    return {
        user: set(products)
        for user, products in run_sql(data_dir, clicks_sql).fetchall()
    }


def test_purchase_model_meets_minimum_auc(spark):
    scores_pdf = models.session_purchase_model(
        spark, sample_tables_dir("sf0.1")
    ).toPandas()

    paid_count = scores_pdf.paid.sum()
    unpaid_count = (~scores_pdf.paid).sum()
    auc = (
        scores_pdf.score.rank()[scores_pdf.paid].mean() - (paid_count + 1) / 2
    ) / unpaid_count
    assert scores_pdf.score.between(0, 1).all()
    assert auc >= 0.7


def test_score_ignores_events_after_feature_window(spark, odd_tables):
    initial_actions = [
        lake_row(CUTOFF_MS, session_id="new"),
        lake_row(CUTOFF_MS - 1, session_id="old"),
    ]
    payments = [
        lake_row(CUTOFF_MS + MINUTE_MS, session_id=session_id, pay_product_ids="1")
        for session_id in ("new", "old", "other")
    ]
    actions_df = user_actions(spark, odd_tables).union(
        make_lake_df(spark, *initial_actions)
    )

    (prediction_before,) = score_sessions(actions_df, models.CUTOFF).collect()
    predictions_after = score_sessions(
        actions_df.union(make_lake_df(spark, *payments)), models.CUTOFF
    ).collect()

    assert prediction_before[:2] == ("new", False)
    assert {row.session_id: row.paid for row in predictions_after} == {
        "new": True,
        "other": False,
    }
    assert min(predictions_after).score == prediction_before.score


def test_score_defaults_to_one_half_without_training_data(spark):
    scores_df = score_sessions(make_lake_df(spark, lake_row(CUTOFF_MS)), models.CUTOFF)
    assert scores_df.collect() == [("s", False, 0.5)]


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(spark):
    data_dir = sample_tables_dir("sf0.1")
    train_clicks = clicks_by_user(data_dir, f"BETWEEN 0 AND {CUTOFF_MS - 1}")
    holdout_clicks = defaultdict(set, clicks_by_user(data_dir, f">= {CUTOFF_MS}"))
    popularity = Counter(
        product for products in train_clicks.values() for product in products
    )
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recs_pdf = (
        models.product_recommendations(spark, data_dir).toPandas().sort_values("place")
    )

    assert set(recs_pdf.user_id) == train_clicks.keys()
    hits = baseline_hits = 0
    for user, user_recs_pdf in recs_pdf.groupby("user_id"):
        products = set(user_recs_pdf.product_id)
        assert (
            list(user_recs_pdf.place) == list(range(1, 11))
            and user_recs_pdf.score.is_monotonic_decreasing
        )
        assert (
            len(products - train_clicks[user]) == 10 and products <= popularity.keys()
        )
        baseline_recs = islice(
            (
                product
                for product in popular_products
                if product not in train_clicks[user]
            ),
            10,
        )
        hits += not holdout_clicks[user].isdisjoint(products)
        baseline_hits += not holdout_clicks[user].isdisjoint(baseline_recs)
    assert hits > baseline_hits


def test_recommends_all_eligible_products_for_small_catalog(spark, everything_is_large):
    clicks = [(1, 10, 0), (1, 11, 0), (1, 12, 0), (2, 10, 0), (2, 10, 5), (None, 13, 0)]
    clicks += [
        (-1, 14, 0),
        (2, 15, -1),
        (2, 16, CUTOFF_MS),
        (2, 11, CUTOFF_MS),
        (3, 10, None),
    ]
    rows = (
        lake_row(event_ms, user_id=user, click_product_id=product)
        for user, product, event_ms in clicks
    )

    recs_df = recommend(make_lake_df(spark, *rows), models.CUTOFF)

    assert sorted(row_multiset(recs_df, "user_id", "place", "product_id")) == [
        (2, 1, 11),
        (2, 2, 12),
    ]


def test_ranking_windows_partition_by_slice_even_for_heavy_users(spark, capsys):
    clicks = [(1, n) for n in range(1200)] + [(2, n) for n in range(1190, 1205)]
    actions_df = make_lake_df(
        spark, *(lake_row(0, user_id=u, click_product_id=n * 999) for u, n in clicks)
    )

    with mock.patch(
        "hourlake.models.recommendations.cut_lineage", wraps=cut_lineage
    ) as cut_lineage_spy:
        recs = (
            recommend(actions_df, models.CUTOFF)
            .where("user_id = 1")
            .orderBy("place")
            .collect()
        )
    for call in cut_lineage_spy.call_args_list:
        call.args[0].explain()

    assert [rec.product_id for rec in recs] == [n * 999 for n in range(1200, 1205)]
    window_specs = re.findall(
        r"row_number\(\) windowspec(.*?) ASC", capsys.readouterr().out
    )
    assert window_specs and all("slice" in spec for spec in window_specs)


def test_segments_are_compact_and_users_match_nearest_centroid(spark):
    users_pdf = models.user_segments(spark, sample_tables_dir("sf0.01")).toPandas()

    features = users_pdf.filter(like="share").to_numpy()
    segments = users_pdf.segment.to_numpy()
    assert set(segments) == {0, 1, 2}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(3)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * features.var(
        axis=0
    ).sum() * len(features)


@pytest.mark.parametrize("searchers", [0, 1])
def test_identical_users_share_segment_with_fewer_distinct_vectors_than_segments(
    spark, searchers
):
    rows = [lake_row(None, user_id=user) for user in (None, -1, 0, 1, 1)]
    rows += [lake_row(user_id=2, search_keyword="")] * searchers

    first, second, *search_users = sorted(
        segment_users(make_lake_df(spark, *rows)).collect()
    )

    assert first[1:] == second[1:] and len(search_users) == searchers
    assert all(
        row.search_share == 1 and row.segment != first.segment for row in search_users
    )


def test_forecast_beats_mean_baseline_and_flags_outage(spark):
    data_dir = sample_tables_dir("sf0.1")
    in_training_period = F.col("action_time_ms").between(
        epoch_ms("2024-02-26"), CUTOFF_MS - 1
    )
    hourly_mean = user_actions(spark, data_dir).where(in_training_period).count() / 264

    forecast_pdf = models.hourly_volume_forecast(spark, data_dir).toPandas()

    total_abs_error = (
        (forecast_pdf.actual_rows - forecast_pdf.expected_rows).abs().sum()
    )
    assert (
        len(forecast_pdf) == 72
        and total_abs_error
        <= 0.7 * (forecast_pdf.actual_rows - hourly_mean).abs().sum()
    )
    assert (
        forecast_pdf.too_low
        == (forecast_pdf.actual_rows < forecast_pdf.expected_rows / 4)
    ).all()
    assert forecast_pdf.too_low[forecast_pdf.dt == "2024-03-09"].sum() >= 3


def test_forecast_excludes_predicted_hours_from_training(spark):
    training_rows = [
        lake_row(CUTOFF_MS - days * DAY_MS) for days in (1, 2) for _ in range(5)
    ]
    actions_df = make_lake_df(
        spark, *training_rows, *[lake_row(CUTOFF_MS + HOUR_MS)] * 99, lake_row(None)
    )

    forecast_rows = sorted(
        forecast_volume(
            actions_df, "2024-03-06", "2024-03-08", "2024-03-08T02"
        ).collect()
    )

    assert [row[1:] for row in forecast_rows] == [
        ("00", 0, pytest.approx(5), True),
        ("01", 99, 0, False),
    ]
