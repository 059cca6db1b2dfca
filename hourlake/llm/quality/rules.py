"""Learn quality rules from labelled documents and apply them without a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.quality.decision_list import DecisionList, learn_decision_list
from hourlake.llm.quality.statistics import quality_features, text_statistics
from hourlake.llm.support.documents import sample_labelled_documents
from hourlake.operators.frames import with_column_evaluated_once

MAX_TRAINING_DOCUMENTS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DecisionList:
    """Learn rules that classify document quality from ``labels`` (``doc_id``, ``quality``).

    The rules are fitted on the statistics of at most ``max_documents`` labelled documents. With no
    labels, the decision list is empty and accepts every document.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_documents)
    with_stats = with_column_evaluated_once(sample, "counts", text_statistics("text"))
    features = quality_features(F.col("counts"))
    examples = with_stats.select(
        F.xxhash64("text").alias("order"), "label", *features.values()
    )
    rows = (
        examples.orderBy("order", "label").limit(max_documents).drop("order").collect()
    )
    is_good, *columns = np.array(rows, float).reshape(len(rows), len(features) + 1).T
    return learn_decision_list(dict(zip(features, columns, strict=True)), is_good == 1)


def judge_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """Add a ``quality`` struct to ``docs``, replacing any existing column of that name.

    The struct contains the ``text_statistics``, ``base_failed`` (too short or too repetitive),
    ``kept`` (passes both the base checks and the rules) and ``rule`` (the first matching rule, if
    any). Rows are evaluated independently, and null or empty texts fail as too short.
    """
    counts = F.col("quality")
    features = quality_features(counts)
    n_words = counts["n_words"]
    failed = (n_words < min_words) | (
        100 * counts["n_repeat_words"] > max_repeated_percent * n_words
    )
    quality = (
        counts.withField("base_failed", failed)
        .withField("kept", ~failed & rules.verdict(features))
        .withField("rule", rules.reason(features))
    )
    with_stats = with_column_evaluated_once(docs, "quality", text_statistics("text"))
    return with_stats.withColumn("quality", quality)
