import logging
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm.near_duplicates import (
    Forest,
    near_duplicate_classes,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support.compare import row_multiset

LONG_TEXT = " ".join(f"w{n}" for n in range(150_000))
EDGE_CASE_ROWS = [
    *[(None, None), (1, None), (2, ""), (3, " "), (4, " ")],
    *[(None, "a b"), (7, "A\tb"), (6, "a b"), (6, "a b"), (8, "a b c"), (8, "b a")],
    *[(None, "nameless")] * 2,
    *[(9, LONG_TEXT), (10, f"{LONG_TEXT} more")],
]


def brute_force_near_duplicates(texts: list[list[str]]) -> list[tuple[int, int, int]]:
    shingles = [
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))} for text in texts
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if texts[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees, strict=True))


@pytest.mark.parametrize("crowds", ["whole", "tiled"])
def test_clusters_and_degrees_match_brute_force(spark, request, monkeypatch, crowds):
    if crowds == "tiled":
        request.getfixturevalue("everything_is_large")
        monkeypatch.setattr("hourlake.llm.near_duplicates.search.BLOCK_TEXTS", 4)
    rng, texts = random.Random(8), []
    for length in (3, 8, 9, 20, 50, 120, 300):
        original = random_words(rng, length)
        texts += (
            apply_random_edits(rng, original, rng.randint(0, length // 40 + 1))
            for _ in range(30)
        )
    chain_words = random_words(rng, 200)
    texts += (chain_words[start : start + 49] for start in range(0, 100, 5))
    rng.shuffle(texts)

    clusters = near_duplicate_classes(documents(spark, map(" ".join, texts)))

    assert sorted(clusters.collect()) == brute_force_near_duplicates(texts)


def test_stops_shortening_prefixes_at_target_recall(spark, caplog):
    original = random_words(random.Random(9), 400)

    def count_levels_searched(texts) -> int:
        caplog.clear()
        with caplog.at_level(logging.INFO, "hourlake.llm.near_duplicates.search"):
            near_duplicate_classes(documents(spark, map(" ".join, texts)))
        return caplog.text.count("prefixes of")

    assert count_levels_searched([*original, f"end{n}"] for n in range(60)) == 1
    assert count_levels_searched([original, original[:330]]) == len(Forest().depths) > 1


def test_signature_agreement_estimates_jaccard_similarity():
    rng, forest = random.Random(10), Forest()
    originals = [random_words(rng, 94, 10**6) for _ in range(300)]
    paired_texts = [text for words in originals for text in (words, words[:76])]

    signatures = forest.signatures(
        *forest.shingle_sets(pa.array(map(" ".join, paired_texts)))
    )

    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / forest.labels), rel=0.15
    )


def test_clustering_handles_edge_case_rows(spark):
    clusters = near_duplicate_classes(
        with_clashing_columns(table(spark, "documents", EDGE_CASE_ROWS))
    )

    singletons = {(doc_id, doc_id, 0): 1 for doc_id in (None, 1, 2, 3, 4)} | {
        (8, 8, 0): 2
    }
    duplicates = {
        (None, 6, 3): 1,
        (6, 6, 3): 2,
        (7, 6, 3): 1,
        (9, 9, 1): 1,
        (10, 9, 1): 1,
    }
    assert row_multiset(clusters) == singletons | duplicates | {(None, None, 1): 2}


def test_keeps_one_row_per_cluster(spark):
    docs = with_clashing_columns(table(spark, "documents", EDGE_CASE_ROWS))

    deduped_df = remove_near_duplicates(docs)

    expected = [
        *EDGE_CASE_ROWS[:5],
        (6, "a b"),
        (8, "a b c"),
        (8, "b a"),
        (None, "nameless"),
        (9, LONG_TEXT),
    ]
    assert row_multiset(deduped_df, "doc_id", "text") == dict.fromkeys(expected, 1)
    assert deduped_df.columns == docs.columns and preserves_clashing_columns(deduped_df)


def test_rejects_forest_too_small_for_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.2, trees=4)
