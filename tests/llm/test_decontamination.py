import random
import re

import pytest

from hourlake.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    capture_physical_plans,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support.compare import row_multiset

ROWS = [
    (1, "  So: THE answer, is\n42! Right?"),
    (1, "the answer is not 42"),
    *[(None, "the answer is 42")] * 2,
    *[(None, "ÉÉ")] * 2,
    (2, None),
    (3, ""),
    (4, "filler " * 200_000 + "éé"),
]


@pytest.fixture
def inputs(spark):
    items = [(1, "The answer is 42."), (2, "éé"), (3, None), (4, "")]
    return with_clashing_columns(table(spark, "documents", ROWS)), table(
        spark, "benchmark", items
    )


@pytest.mark.parametrize("hashes_per_scan", [1000, 25])
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, everything_is_large, hashes_per_scan
):
    monkeypatch.setattr("hourlake.llm.decontamination.HASHES_PER_SCAN", hashes_per_scan)
    rng = random.Random(2)
    items = [random_words(rng, rng.randint(2, 9), vocabulary=6) for _ in range(20)]
    texts = [random_words(rng, rng.randint(0, 40), vocabulary=6) for _ in range(60)]
    benchmark_df = table(spark, "benchmark", enumerate(map(" ".join, items)))

    result_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df, window_words=4
    )

    def brute_force_search(words: list[str]) -> tuple:
        hits = {
            (item_id, position)
            for item_id, item in enumerate(items)
            for ngram in (
                item[offset : offset + 4] for offset in range(max(len(item) - 3, 1))
            )
            for start in range(len(words))
            if words[start : start + len(ngram)] == ngram
            for position in range(start, start + len(ngram))
        }
        return (
            len(words),
            sorted({hit[1] for hit in hits}),
            sorted({hit[0] for hit in hits}),
        )

    assert [row[1:] for row in result_df.orderBy("doc_id").collect()] == list(
        map(brute_force_search, texts)
    )


def test_tokenizes_on_all_separators_without_regexp_functions(spark):
    texts = [
        f"{char}One{char}{char}TWO{char}" for char in map(chr, [*range(256), 0x1F600])
    ]
    input_dfs = (documents(spark, texts), table(spark, "benchmark", [(1, "one two")]))
    results = []

    plans = capture_physical_plans(
        spark, lambda: results.extend(find_contamination(*input_dfs).collect())
    )

    tokenized_texts = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    expected = [
        (len(tokens), [0, 1] if tokens == ["one", "two"] else [])
        for tokens in tokenized_texts
    ]
    assert [row[1:3] for row in sorted(results)] == expected
    assert "posexplode" in plans and "regexp_" not in plans


def test_removes_only_contaminated_documents(inputs):
    cleaned_df = remove_contaminated_documents(*inputs)

    assert row_multiset(cleaned_df, "doc_id", "text") == {
        ROWS[1]: 1,
        (None, "ÉÉ"): 2,
        (2, None): 1,
        (3, ""): 1,
    }
    assert cleaned_df.columns == inputs[0].columns and preserves_clashing_columns(
        cleaned_df
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(inputs):
    cleaned_df = remove_contaminated_spans(*inputs)

    assert row_multiset(cleaned_df, "doc_id", "text") == {
        (1, "  So: Right?"): 1,
        ROWS[1]: 1,
        (None, ""): 2,
        (None, "ÉÉ"): 2,
        (2, None): 1,
        (3, ""): 1,
        (4, "filler " * 200_000): 1,
    }
