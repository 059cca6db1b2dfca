"""End-to-end pipeline tests using synthetic documents and a made-up toxic word."""

import random

import pytest

import corpus_pipeline
from hourlake.llm.tables import read_corpus_table
from hourlake.session import save_working_copy
from tests.llm.corpus import (
    preserves_clashing_columns,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import sorted_column_values

TOXIC = set(range(30))
COPIES = {300, 301}
LEAKED = {31}
WORDLESS = {302, 303}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    rng = random.Random(13)
    words = [random_words(rng, 80, vocabulary=200) for _ in range(300)]
    for doc_id in TOXIC:
        words[doc_id][rng.randrange(80)] = "grob"
    texts = [*map(" ".join, [*words, words[30], [*words[30], "more"]]), None, ""]
    rows = [
        (n, text, None, "small" if n % 3 == 0 else None) for n, text in enumerate(texts)
    ]
    return write_corpus(
        tmp_path,
        documents=[*rows, rows[40]],
        labels=[(n, 1, int(n in TOXIC)) for n in range(5, 300)],
        benchmark=[(1, " ".join(words[31][20:35]).upper())],
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    docs = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    *filters, (_, mix), (_, pack) = corpus_pipeline.STAGES

    for (name, stage), rejected_ids in zip(
        filters, [TOXIC, COPIES, LEAKED], strict=True
    ):
        input_df = docs
        docs = save_working_copy(stage(spark, docs, data_dir), name)
        assert (
            set(sorted_column_values(input_df, "doc_id"))
            - set(sorted_column_values(docs, "doc_id"))
            == rejected_ids
        )
        assert docs.exceptAll(input_df).isEmpty()

    mixed_df = save_working_copy(mix(spark, docs, data_dir), "mixed")
    word_counts = (
        mixed_df.selectExpr("source", "regexp_count(text, 'w') AS n")
        .groupBy("source")
        .sum("n")
    )
    total = 80 * (docs.count() - len(WORDLESS))
    assert dict(word_counts.collect()) == {
        "small": round(total / 3),
        None: round(total * 2 / 3),
    }
    assert mixed_df.dtypes == docs.dtypes and preserves_clashing_columns(mixed_df)

    packed_df = pack(spark, mixed_df, data_dir).selectExpr("explode(doc_ids) AS doc_id")
    assert sorted_column_values(packed_df, "doc_id") == sorted_column_values(
        mixed_df, "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    sequences = corpus_pipeline.run(spark, write_corpus(tmp_path))

    assert "input_ids" in sequences.columns and sequences.isEmpty()
