import random
import re
from fractions import Fraction
from itertools import chain

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourlake.llm.line_dedup import remove_similar_lines
from hourlake.llm.line_dedup.sketches import sketch_lines
from hourlake.llm.support.hashing import hash_words
from hourlake.session import save_working_copy
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    capture_physical_plans,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support.compare import row_multiset


def brute_force_deduplicate_lines(texts: list[str], threshold: Fraction) -> list[str]:
    seen: list[set[str]] = []

    def should_keep(line: str) -> bool:
        words = set(line.split())
        matches = (
            len(words & other) >= threshold * len(words | other) for other in seen
        )
        is_kept = not words or not any(matches)
        seen.append(words)
        return is_kept

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@pytest.mark.parametrize(
    "threshold, bits, joins", [("0.8", 12, "plain"), ("0.55", 1, "salted")]
)
def test_line_dedup_matches_brute_force(
    spark, request, monkeypatch, threshold, bits, joins
):
    if joins == "salted":
        request.getfixturevalue("everything_is_large")
        monkeypatch.setattr("hourlake.llm.line_dedup.join.HOT_MEETING_LINES", 12)
    rng, lines = random.Random(1), []
    for length in [*range(1, 14), 30, 124, 125, 126, 250, 400]:
        original = random_words(rng, length, vocabulary=12 if length < 10 else 5000)
        lines += (
            " ".join(apply_random_edits(rng, original, rng.randint(0, length // 2)))
            for _ in range(25)
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]

    deduped_df = remove_similar_lines(documents(spark, texts), float(threshold), bits)

    expected = brute_force_deduplicate_lines(texts, Fraction(threshold))
    assert dict(deduped_df.select("doc_id", "text").collect()) == dict(
        enumerate(expected)
    )


def test_line_dedup_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(50_000))
    rows = [
        (None, "a b c d"),
        (1, "a b c d e\n\na b c d e f\n \t\nb\tc\ra  d\nA B C D"),
        (2, None),
        (3, ""),
        *[(4, "new\nnew\nA B C D")] * 2,
        (5, long_text),
        (6, f"x {long_text}\nend"),
    ]

    deduped_df = remove_similar_lines(
        with_clashing_columns(table(spark, "documents", rows))
    ).cache()

    assert row_multiset(
        deduped_df, "doc_id", "text", "n_chars", "n_lines", "n_removed"
    ) == {
        (None, "a b c d", 7, 1, 0): 1,
        (1, "\n \t\nA B C D", 11, 6, 3): 1,
        (2, None, None, 0, 0): 1,
        (3, "", 0, 1, 0): 1,
        (4, "new", 3, 3, 2): 2,
        (5, long_text, len(long_text), 1, 0): 1,
        (6, "end", 3, 2, 1): 1,
    }
    assert preserves_clashing_columns(deduped_df)


def test_line_dedup_uses_no_python_udfs(spark):
    docs = documents(spark, ["a b c d e\nf g", " e  d\vc\fb \nf\tg\nf h"])
    results = []

    plans = capture_physical_plans(
        spark, lambda: results.extend(remove_similar_lines(docs).collect())
    )

    assert [row.text for row in sorted(results)] == ["a b c d e\nf g", "f h"]
    assert "posexplode" in plans and not re.findall(
        "InArrow|InPandas|EvalPython", plans
    )
    assert "rarity#" not in plans, "the rarity table must not be copied into every line"


def test_prefixes_contain_rarest_words(spark):
    docs = documents(spark, [f"the of and x{n} y{n}" for n in range(30)])

    prefixes = [
        line.prefix for line in sketch_lines(docs, 16, Fraction(4, 5)).collect()
    ]

    assert len(set(chain(*prefixes))) == sum(map(len, prefixes)) == 60


def test_sketching_reads_each_text_once_and_leaves_nothing_cached(spark):
    sc = spark.sparkContext
    docs = documents(spark, ["a b c\nd e", "d e", "f"])
    read_count = sc.accumulator(0)
    cached_before = set(sc._jsc.getPersistentRDDs())
    instrumented_df = spark.createDataFrame(
        docs.rdd.map(lambda row: read_count.add(1) or row), docs.schema
    )

    assert sketch_lines(instrumented_df, 8, Fraction(4, 5)).count() == 4

    assert read_count.value == 3
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


def test_sketches_only_first_occurrence_of_duplicate_lines(spark):
    lines = sketch_lines(documents(spark, ["a b a\nc\na b a", "c"]), 8, Fraction(4, 5))

    sorted_rows = (
        lines.orderBy("place")
        .select("is_copy", "size", F.array_size("prefix"))
        .collect()
    )

    assert sorted_rows == [
        (False, 2, 1),
        (False, 1, 1),
        (True, None, None),
        (True, None, None),
    ]


def test_words_with_hash_collisions_remain_distinct(spark):
    words = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("word"))
    words_by_hash = words.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash.where("size(words) = 2").first().words
    texts = [f"{word_a} {word_b} a b", f"{word_a} {word_b} a b c", word_a, word_b]

    deduped_df = remove_similar_lines(documents(spark, texts))

    assert [row.n_removed for row in deduped_df.orderBy("doc_id").collect()] == [
        0,
        1,
        0,
        0,
    ]


def test_lines_match_across_bitmap_widths(spark):
    def make_line(size: int, group_id: int) -> str:
        return " ".join(f"w{group_id}-{n}" for n in range(size))

    sizes = range(52, 80)
    texts = [
        f"{make_line(size, size)}\n{make_line(size * 5 // 4, size)}" for size in sizes
    ]

    deduped_df = remove_similar_lines(documents(spark, texts)).orderBy("doc_id")

    assert [row.text for row in deduped_df.collect()] == [
        make_line(size, size) for size in sizes
    ]


@pytest.mark.parametrize("joins", ["plain", "salted"])
def test_avoids_all_pairs_join_when_earliest_line_does_not_match(
    spark, request, monkeypatch, joins
):
    if joins == "salted":
        request.getfixturevalue("everything_is_large")
        monkeypatch.setattr("hourlake.operators.salting.ROWS_PER_SALT", 300)
        monkeypatch.setattr("hourlake.llm.line_dedup.join.HOT_MEETING_LINES", 100)
    rng, texts, pair_counts = random.Random(3), [], []
    for doc_id in range(800):
        edit_positions = rng.sample(range(40), 3)
        texts.append(
            " ".join(
                f"x{doc_id}-{i}" if i in edit_positions else f"w{i}" for i in range(40)
            )
        )

    def save_and_count_pairs(df, purpose):
        saved_df = save_working_copy(df, purpose)
        if {"line_id", "other_id"} <= set(saved_df.columns):
            pair_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(
        "hourlake.llm.line_dedup.join.save_working_copy", save_and_count_pairs
    )

    deduped_df = remove_similar_lines(documents(spark, texts)).orderBy("doc_id")

    assert [row.text for row in deduped_df.collect()] == brute_force_deduplicate_lines(
        texts, Fraction(4, 5)
    )
    assert 0 < sum(pair_counts) <= 10 * len(texts)


@pytest.mark.parametrize("bits", [12, 20])
def test_ranks_are_int32_and_increase_with_word_frequency(spark, bits):
    texts = [f"w{power}" for power in range(8) for _ in range(2**power)]

    lines = sketch_lines(documents(spark, texts), bits, Fraction(4, 5)).where(
        "NOT is_copy"
    )

    ranks = [line.prefix[0] for line in lines.orderBy("place").collect()]
    assert len(ranks) == 8 and ranks == sorted(set(ranks))
    assert dict(lines.dtypes)["prefix"] == "array<int>"


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        remove_similar_lines(documents(spark, []), 0)


def test_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(14)
    parts = ["a", "b", "\x00", "é", "a" * 7, "b" * 8, *" \t\n\v\f\r\x1f"]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)),
    ]
    words = [(text or "").encode().split() for text in texts]

    hashes, counts = hash_words(pa.array(texts))

    assert counts.tolist() == list(map(len, words))
    pairs = set(zip(chain(*words), hashes.tolist(), strict=True))
    assert len(pairs) == len(set(chain(*words))) == len(set(hashes))
