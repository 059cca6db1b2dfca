"""Check skew-handling operators (slicing and salting) against plain Python reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from hourlake.operators.baskets import frequent_pairs
from hourlake.operators.salting import (
    key_totals,
    lookup_join,
    salt_hot_keys,
    with_key_totals,
)
from hourlake.operators.sequences import as_of_join, count_transitions, running_max
from tests.support.compare import row_multiset

SPAN = 10
TIMELINE_SCHEMA = "key string, position bigint, value int"


@pytest.fixture(scope="module")
def timeline() -> list[tuple[str, int, int]]:
    """Return rows skewed toward one key, with ties and empty slices. A third are duplicates."""
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", "c"]
    positions = [*range(25), *range(70, 95), 2**63 - 1]
    rows = [
        (rng.choice(keys), rng.choice(positions), rng.randrange(5)) for _ in range(200)
    ]
    return [*rows, *[("hot", 20, 1)] * 100, ("lone", 0, 0)]


def make_repartitioned_df(spark, rows):
    return spark.createDataFrame(rows, TIMELINE_SCHEMA).repartition(4)


def test_salting_spreads_hot_key_duplicates_and_replicates_lookup_rows(
    spark, everything_is_large
):
    df = make_repartitioned_df(spark, [("hot", 0, 0)] * 12 + [("cold", 0, 0)])
    key_counts_df = key_totals(df, ["key"])

    salted_df, replicated_df = salt_hot_keys(df, key_counts_df, ["key"], key_counts_df)

    assert max(row_multiset(salted_df, "key", "salt").values()) <= 6
    assert row_multiset(replicated_df, "key", "salt") == Counter(
        [("cold", 0), *(("hot", n) for n in range(4))]
    )


def test_preserves_rows_when_hot_keys_exceed_broadcast_limit(
    spark, timeline, everything_is_large, monkeypatch
):
    monkeypatch.setattr("hourlake.operators.salting._MAX_HOT_KEYS", 1)
    totals = Counter()
    for key, _, value in timeline:
        totals[key] += value

    joined_df = with_key_totals(
        make_repartitioned_df(spark, timeline), ["key"], F.sum("value").alias("total")
    )

    actual = row_multiset(joined_df, "key", "position", "value", "total")
    assert actual == Counter((*row, totals[row[0]]) for row in timeline)


def test_large_lookup_join_keeps_unmatched_rows(spark, timeline, everything_is_large):
    names = {"hot": "H", "a": "A"}
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")

    joined_df = lookup_join(
        make_repartitioned_df(spark, timeline), lookup_df, ["key"], len(names)
    )

    assert row_multiset(joined_df) == Counter(
        (*row, names.get(row[0])) for row in timeline
    )


def test_counts_transitions_across_slice_boundaries(spark, timeline):
    expected = Counter()
    for key in {row[0] for row in timeline}:
        values = [
            value for row_key, _, value in sorted(set(timeline)) if row_key == key
        ]
        expected.update(pairwise([*values, None]))

    transitions_df = count_transitions(
        make_repartitioned_df(spark, timeline), "key", "position", "value", SPAN
    )

    assert {
        (row.source, row.target): row.steps for row in transitions_df.collect()
    } == expected


def test_running_max_carries_across_slices(spark, timeline):
    rng = random.Random(6)
    key_positions = sorted({row[:2] for row in timeline})
    rows = [(key, position, rng.randrange(1000)) for key, position in key_positions]
    expected = Counter(
        (key, position, value, max(v for k, p, v in rows if k == key and p <= position))
        for key, position, value in rows
    )

    assert (
        row_multiset(
            running_max(
                make_repartitioned_df(spark, rows), "key", "position", "value", SPAN
            )
        )
        == expected
    )


def test_as_of_join_matches_facts_in_any_earlier_slice(
    spark, timeline, everything_is_large
):
    facts = [
        ("hot", 3, 30),
        ("hot", 20, 31),
        ("hot", 45, 32),
        ("hot", 89, 33),
        ("a", 80, 34),
    ]

    def get_latest_fact(key, position):
        return max(
            ((p, v) for k, p, v in facts if k == key and p <= position), default=None
        )

    df = make_repartitioned_df(spark, timeline)
    joined_df = as_of_join(
        df, make_repartitioned_df(spark, facts), "key", "position", SPAN
    )

    assert row_multiset(joined_df) == Counter(
        (*row, get_latest_fact(*row[:2])) for row in timeline
    )


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_frequent_pairs_match_brute_force_counts(spark, min_count, everything_is_large):
    rng = random.Random(8)
    baskets = [rng.sample(range(12), rng.randint(1, 4)) for _ in range(30)]
    baskets += [
        baskets[0],
        list(range(150)),
        list(range(0, 300, 2)),
        [500, 501],
        [501, 500],
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    baskets_df = spark.createDataFrame(
        [[basket] for basket in [*baskets, []]], "items array<bigint>"
    )

    pairs = frequent_pairs(baskets_df, min_count).collect()

    assert {(a, b): count for a, b, count, _ in pairs} == {
        pair: count for pair, count in pair_counts.items() if count >= min_count
    }
    for a, b, count, lift in pairs:
        assert lift == pytest.approx(
            count * len(baskets) / (item_counts[a] * item_counts[b])
        )


def test_single_huge_basket_avoids_quadratic_pair_explosion(spark):
    baskets_df = spark.createDataFrame(
        [[list(range(100_000))], [[7, 99_999]]], "items array<bigint>"
    )
    assert frequent_pairs(baskets_df, 2).collect() == [(7, 99_999, 2, 1.0)]
