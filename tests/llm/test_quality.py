import numpy as np
from pyspark.sql import functions as F

from hourlake.llm.quality import judge_quality, learn_quality_rules
from hourlake.llm.quality.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from hourlake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support.compare import row_multiset
from tests.support.session import sample_tables_dir

NO_RULES = DecisionList((), default=True)


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = dict(zip("abcd", rng.random((4, 6000)), strict=True))
    is_bad = (examples["a"] > 0.9) | ((examples["b"] > 0.6) & (examples["c"] <= 0.3))
    noisy_is_bad = is_bad ^ (rng.random(6000) < 0.02)

    model = learn_decision_list(examples, ~noisy_is_bad)

    is_rejected = np.logical_or.reduce([rule.covers(examples) for rule in model.rules])
    assert model.default and (is_rejected == is_bad).mean() > 0.99
    feature_sets = {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in model.rules
    }
    assert {frozenset("a"), frozenset("bc")} <= feature_sets and len(model.rules) <= 4


def test_indistinguishable_examples_produce_no_rules():
    assert learn_decision_list({"a": np.ones(9)}, np.arange(9) < 3) == DecisionList(
        (), False
    )
    assert learn_decision_list({"a": np.ones(0)}, np.ones(0, bool)) == NO_RULES


def test_first_matching_rule_takes_precedence(spark):
    threshold_rules = tuple(
        Rule((Condition("n", True, limit),), verdict=limit > 0) for limit in (1, 0)
    )
    rules = DecisionList(threshold_rules, default=True)
    features = {"n": F.col("id")}

    predictions = spark.range(3).select(rules.verdict(features), rules.reason(features))

    assert predictions.collect() == [(True, None), (False, "n > 0"), (True, "n > 1")]


def test_rules_generalize_to_held_out_documents(spark):
    data_dir = sample_tables_dir("sf0.01")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))

    held_out_df = labels.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    rules_only_df = judge_quality(docs.join(held_out_df, "doc_id"), rules, 0, 100)

    confusion = row_multiset(rules_only_df, "good", "quality.kept")
    assert (
        confusion[True, False] == 0
        and confusion[False, True] <= 0.1 * confusion[False, False]
    )


def test_computes_full_text_statistics_without_shuffle_or_python_udfs(spark, capsys):
    long_text = " ".join(f"w{n % 60_000}" for n in range(100_000))
    docs = with_clashing_columns(
        documents(spark, [None, "a a a a", "a b c", long_text])
    )

    quality_df = judge_quality(
        docs.union(docs).withColumn("quality", F.lit(1)), NO_RULES
    )

    assert row_multiset(
        quality_df, "quality.n_words", "quality.n_repeat_words", "quality.kept"
    ) == {
        (0, 0, False): 2,
        (4, 4, False): 2,
        (3, 0, False): 2,
        (100_000, 80_000, False): 2,
    }
    quality_df.explain()
    plan = capsys.readouterr().out
    assert (
        preserves_clashing_columns(quality_df)
        and "Exchange" not in plan
        and "Python" not in plan
    )
