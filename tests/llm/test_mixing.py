import random
from collections import Counter

import numpy as np
import pytest

from hourlake.llm.mixing import cycling_weights, mix_sources
from hourlake.llm.mixing.slots import SlotPlan, permute
from hourlake.llm.mixing.targets import allocate_capped_targets
from hourlake.llm.support.running_totals import with_exclusive_running_total
from hourlake.session import using_settings
from tests.llm.corpus import preserves_clashing_columns, table, with_clashing_columns
from tests.support.compare import row_multiset, sorted_column_values


def test_redistributes_shortfall_from_capped_sources():
    sizes = {"a": 1, "b": 10, "c": 100, "d": 100, None: 0, "unweighted": 50}
    weights = {"a": 3, "b": 2, "c": 1, "d": 3, None: 1}

    targets = allocate_capped_targets(sizes, weights, total=113, max_repeats=3)

    assert targets == {"a": 3, "b": 30, "c": 20, "d": 60, None: 0, "unweighted": 0}
    assert cycling_weights(["é", None, "a", "Z"]) == {"Z": 1, "a": 2, "é": 3, None: 1}


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_each_key_produces_a_permutation(count):
    permutations = [
        permute(np.arange(count), count, np.full(count, key, np.uint64))
        for key in (1, 2)
    ]

    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 64 or (permutations[0] == permutations[1]).mean() < 0.2


def test_shard_source_counts_vary_randomly_and_sum_to_quotas():
    quotas = np.array([60_000, 30_000, 10_001, 0])
    plan = SlotPlan(quotas, quotas, block_words=1, shard_blocks=1000, seed=0)

    offsets, counts = map(
        np.array, zip(*map(plan.source_counts, range(plan.shards)), strict=True)
    )

    assert (
        list(counts.sum(axis=1)) == [1000] * 100 + [1]
        and (counts.sum(axis=0) == quotas).all()
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 10 < counts[:-1, 0].std() < 30


def test_running_totals_carry_across_partitions_of_hot_key(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 10 = 0, false) key", "2 size", "0 same"
    )

    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = with_exclusive_running_total(df, "key", ["same"], "size")

    assert sorted_column_values(totals.filter("key IS NULL"), "before") == list(
        range(0, 1620, 2)
    )
    assert sorted_column_values(totals.filter("key"), "before") == list(
        range(0, 180, 2)
    )


def test_word_counts_reconcile_across_account_blocks_and_documents(spark):
    rng = random.Random(11)
    sources = ["hot"] * 60 + ["mid"] * 14 + [None] * 2
    texts = [" ".join(f"{n}.{i}" for i in range(rng.randint(1, 40))) for n in range(76)]
    docs = table(
        spark,
        "documents",
        ((n, texts[n], "en", name) for n, name in enumerate(sources)),
    )
    weights = {"hot": 1, "mid": 1, None: 1}

    mix = mix_sources(docs, weights, block_words=16, shard_blocks=10)

    allocations = mix.account().collect()
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        Counter(" ".join(sorted_column_values(mix.documents(), "text")).split())
        == word_counts
    )
    sampled_counts = Counter({row.doc_id: row.taken for row in allocations})
    assert (
        Counter(int(word.split(".")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    for source in weights:
        source_rows = [row for row in allocations if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        repeats = {
            word_counts[word]
            for row in source_rows
            for word in texts[row.doc_id].split()
        }
        assert max(repeats) - min(repeats) <= 1 and max(repeats) <= 3
    assert sorted(block.shard * 10 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(weights)

    repartitioned_mix = mix_sources(
        docs.repartition(3), weights, block_words=16, shard_blocks=10
    )
    assert sorted(repartitioned_mix.blocks().collect()) == sorted(blocks)


def test_mixing_handles_edge_case_rows(spark):
    long_text = " w" * 100_000
    rows = [
        (None, " a\n b "),
        (None, " a\n b "),
        (1, None),
        (1, ""),
        (1, "c"),
        (1, "d"),
        (2, long_text),
    ]
    docs = with_clashing_columns(table(spark, "documents", rows))

    mix = mix_sources(docs, cycling_weights, total_share=2)

    expected = {(None, 2, 4): 2, (1, 0, 0): 2, (1, 1, 2): 2, (2, 100_000, 200_000): 1}
    assert row_multiset(mix.account(), "doc_id", "size", "taken") == expected
    mixed_df = mix.documents()
    assert row_multiset(mixed_df, "doc_id", "text") == {
        rows[0]: 4,
        (1, "c"): 2,
        (1, "d"): 2,
        (2, long_text): 2,
    }
    assert mixed_df.columns == docs.columns and preserves_clashing_columns(mixed_df)
