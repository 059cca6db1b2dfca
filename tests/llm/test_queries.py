"""Compare the named corpus queries with their reference SQL on sample, edge-case and empty tables."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from hourlake.llm import queries
from hourlake.llm.near_duplicates import Forest
from hourlake.llm.sql import get_corpus_statement
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_corpus_sql, write_corpus
from tests.support.session import sample_tables_dir

STATEMENTS = {
    "deduplicated_lines": queries.deduplicated_lines,
    "text_statistics": queries.quality_verdicts,
    "benchmark_contamination": queries.benchmark_contamination,
    "page_record_types": queries.archived_pages,
    "source_targets": queries.source_mix,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_tables_dir("sf0.001")
    corpus_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return write_corpus(corpus_dir)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "One, TWO # three\nx\n \nx\n ",
        "a b c d a b c",
    ] * 2
    sources = [None, "é", "z", "Z"]
    return write_corpus(
        corpus_dir,
        documents=[(i, text, None, sources[i % 4]) for i, text in enumerate(texts)],
        labels=[(0, 1, 0), (1, None, None), (4, 0, 1), (99, 0, 1)],
        benchmark=[
            (10, "one two"),
            (9, "ONE"),
            (9, "one"),
            (3, None),
            (4, "?!"),
            (None, "b c"),
        ],
        pages=[(i, None, text) for i, text in enumerate(texts)],
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_queries_match_reference_sql(spark, data_dir, name):
    assert_matches_corpus_sql(
        STATEMENTS[name](spark, data_dir), data_dir, get_corpus_statement(name)
    )


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).depths[-1])"
    pickled_forest = cloudpickle.dumps(Forest(), pickle.HIGHEST_PROTOCOL)

    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", script], input=pickled_forest
    )

    assert int(stdout) == Forest().depths[-1]
