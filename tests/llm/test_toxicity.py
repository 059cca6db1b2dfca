"""Tests for the toxicity tagger, using made-up nonsense words as toxic terms."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.llm.queries import toxicity_scores
from hourlake.llm.toxicity import (
    Scorer,
    fit_tagger,
    infer_spans,
    learn_toxicity,
    remove_toxic_documents,
    toxicity,
)
from hourlake.llm.toxicity.crf import Tagger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    random_words,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import row_multiset, sorted_column_values
from tests.support.session import sample_tables_dir


@pytest.fixture(scope="module")
def scorer(spark) -> Scorer:
    """Train a scorer that always tags "grob" as toxic, and "melon" only after "you"."""
    rng, rows = random.Random(5), []
    for phrase, toxic_word in [
        ("grob", "grob"),
        ("you melon", "melon"),
        ("ripe melon", ""),
    ] * 60:
        prefix = " ".join([*random_words(rng, rng.randint(0, 5)), phrase])
        span = (len(prefix) - len(toxic_word), len(prefix))
        rows.append((" ".join([prefix, *random_words(rng, rng.randint(0, 5))]), [span]))
    schema = "text string, spans array<struct<start: long, end: long>>"
    return Scorer(
        fit_tagger(spark.createDataFrame([*rows, (None, None), ("", [(3, 9)])], schema))
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 2]])
def test_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(len(lengths))
    n_tokens = sum(lengths)
    model = Tagger(
        np.arange(n_tokens), rng.normal(0, 3, n_tokens), rng.normal(0, 2, (2, 2))
    )
    start_offsets = np.cumsum([0, *lengths[:-1]])
    expected = []
    for emission_scores in np.split(model.weights, start_offsets[1:]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(emission_scores))))
        transition_scores = [
            model.transitions[[0, *tags[:-1]], tags].sum() for tags in tag_sequences
        ]
        weights = np.exp(tag_sequences @ emission_scores + transition_scores)
        expected += list(weights @ tag_sequences / weights.sum())

    token_features = np.arange(n_tokens, dtype=np.uint64)[None] << np.uint64(42)
    marginals = model.marginals(
        token_features, np.isin(np.arange(n_tokens), start_offsets)
    )

    assert marginals == pytest.approx(expected, rel=1e-5)


def test_detects_toxic_spans_from_context_at_any_offset(spark, scorer):
    texts = [
        "İ \U0001f600 “GROB”, grob!",
        "ripe melon",
        "you melon",
        "w1 " * 400_000 + "grob",
    ]

    scored_rows = (
        documents(spark, texts).select("text", toxicity("text", scorer)).collect()
    )

    toxic_phrases = [
        [text[start:end] for start, end in result.spans] for text, result in scored_rows
    ]
    assert toxic_phrases == [["GROB”, grob"], [], ["melon"], ["grob"]]
    assert [result.score > 0.5 for _, result in scored_rows] == [
        True,
        False,
        True,
        True,
    ]


def test_only_toxic_rows_are_removed(spark, scorer):
    docs = with_clashing_columns(documents(spark, ["grob", *EDGE_CASE_TEXTS]))

    filtered_df = remove_toxic_documents(docs.union(docs), scorer)

    assert row_multiset(filtered_df, "text") == {(text,): 2 for text in EDGE_CASE_TEXTS}
    assert filtered_df.columns == docs.columns and preserves_clashing_columns(
        filtered_df
    )


def test_benign_words_in_duplicated_toxic_text_are_not_tagged(spark):
    rng = random.Random(6)

    def make_text(*inserted_words: str) -> str:
        return " ".join(
            [*random_words(rng, 10, 30), *inserted_words, *random_words(rng, 10, 30)]
        )

    rows = [(make_text(), False) for _ in range(400)] + [
        (make_text("grob"), True) for _ in range(15)
    ]
    rows += [(make_text("grob", "rare", "bystander"), True)] * 30 + [(None, True)]

    tagged_rows = infer_spans(
        spark.createDataFrame(rows, "text string, label boolean")
    ).collect()

    assert [text[start:end] for text, spans in tagged_rows for start, end in spans] == [
        "grob"
    ] * 45


@pytest.mark.parametrize(
    "labels", [[], [(4, 1, 1)], [(4, 1, 0), (None, 1, 1), (0, 1, None)]]
)
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)

    untrained_scorer = learn_toxicity(docs, table(spark, "labels", labels))

    assert remove_toxic_documents(docs, untrained_scorer).count() == len(
        EDGE_CASE_TEXTS
    )


def test_classifies_held_out_documents_accurately(spark):
    data_dir = sample_tables_dir("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")

    # Exclude low-quality documents labelled toxic, since some no longer contain any toxic words.
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1 OR toxic = 0"
    )
    confusion = row_multiset(scored_df.join(labels, "doc_id"), "toxic", "predicted")

    assert (
        confusion[1, 0] <= 0.05 * confusion[1, 1]
        and confusion[0, 1] <= 0.005 * confusion[0, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = sorted_column_values(
        spark.range(300).filter(F.crc32(F.col("id").cast("string")) % 4 == 2), "id"
    )
    rng = random.Random(7)
    is_toxic = [n in held_out_ids[:30] for n in range(300)]
    texts = (
        " ".join([*random_words(rng, 9, 50), "grob" * toxic]) for toxic in is_toxic
    )
    labels = ((n, 1, int(toxic)) for n, toxic in enumerate(is_toxic))
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), labels=labels)

    assert (
        sorted_column_values(toxicity_scores(spark, data_dir), "predicted") == [0] * 300
    )
