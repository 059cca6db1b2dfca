"""Infer word-level labels from document-level labels.

A cue is a word or stem. It is considered toxic if it is significantly associated with toxic
documents. Duplicates of a toxic document would make all its rare words look significant, so
evidence is measured in occurrences that differ in both neighbours, which duplicates barely affect.
As a result, words that occur only in one fixed phrase are missed and need labelled spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.support.batches import (
    iter_batch_chunks,
    lengths_to_offsets,
    build_span_array,
)
from hourlake.llm.toxicity.features import lexical_features, context_features
from hourlake.llm.toxicity.words import TokenizedTexts

# The lexicon is part of the model and is sent to every task, at eight bytes per cue.
MAX_CUES = 500_000
# Assumed P(toxic document | toxic cue). Below 1 to allow for label noise.
_CUE_PRECISION = 0.95
_MIN_PRECISION = 0.8


def infer_spans(labelled_df: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Return ``text`` and its toxic word ``spans`` for each row (``text``, boolean ``label``).

    Spans cover the words in toxic texts that match one of at most ``max_cues`` toxic cues. The input
    is scanned several times.
    """
    texts_df = labelled_df.select(F.make_valid_utf8("text").alias("text"), "label")
    label_spans = partial(
        _label_toxic_spans, lexicon=_find_toxic_cues(texts_df, max_cues)
    )
    return texts_df.mapInArrow(
        label_spans, "text string, spans array<struct<start: long, end: long>>"
    )


def _find_toxic_cues(texts_df: DataFrame, max_cues: int) -> np.ndarray:
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    base_rate = texts_df.agg(F.avg(F.col("label").cast("double"))).first()[0]
    if not base_rate or base_rate >= _CUE_PRECISION:
        return np.zeros(0, np.int64)
    candidates = (
        texts_df.mapInArrow(
            _count_document_frequencies, "cue long, toxic long, clean long"
        )
        .groupBy("cue")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean"))
        .filter((n_toxic >= 2) & (n_toxic >= _MIN_PRECISION * (n_toxic + n_clean)))
        .orderBy(n_toxic.desc(), "cue")
        .limit(max_cues)
        .toArrow()
    )
    find_occurrences = partial(
        _find_cue_occurrences, suspects=candidates["cue"].to_numpy()
    )
    # Down-weight occurrences that share a neighbour, as in near-duplicates, so they count only once.
    neighbour_counts = (
        F.count("*").over(Window.partitionBy("cue", side))
        for side in ("before", "after")
    )
    context_counts = (
        texts_df.filter("label")
        .mapInArrow(find_occurrences, "cue long, before long, after long")
        .distinct()
        .withColumn("weight", 1 / F.greatest(*neighbour_counts))
        .groupBy("cue")
        .agg(F.round(F.sum("weight"), 6).alias("contexts"))
        .toArrow()
    )
    return _filter_significant_cues(
        candidates.join(context_counts, "cue", join_type="inner"), base_rate
    )


def _filter_significant_cues(suspects: pa.Table, base_rate: float) -> np.ndarray:
    """Return the cues whose likelihood ratio exceeds a threshold corrected for multiple testing."""
    cues, n_toxic, n_clean, n_contexts = (
        column.to_numpy() for column in suspects.columns
    )
    # Extra occurrences within a document add evidence, but less than extra documents do.
    evidence = np.minimum(n_contexts, np.sqrt(n_contexts * n_toxic))
    toxic_score = evidence * np.log(_CUE_PRECISION / base_rate)
    clean_score = n_clean * np.log((1 - base_rate) / (1 - _CUE_PRECISION))
    # Correct for candidate selection: a cue needs a second toxic document to qualify, which happens
    # by chance with probability base_rate.
    return cues[toxic_score - clean_score > np.log(max(len(cues), 1) / base_rate)]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each cue's toxic and clean document counts per chunk of rows."""
    for batch in iter_batch_chunks(batches):
        words = TokenizedTexts(batch["text"])
        labels = batch["label"].to_numpy(zero_copy_only=False)
        text_indices = words.text_numbers
        for hashes in lexical_features(words):
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            n_cues = len(encoded.dictionary)
            pairs = np.sort(text_indices * n_cues + encoded.indices.to_numpy())
            rows, codes = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], max(n_cues, 1)
            )
            n_toxic = np.bincount(codes[labels[rows]], minlength=n_cues)
            n_clean = np.bincount(codes, minlength=n_cues) - n_toxic
            yield pa.record_batch(
                {"cue": encoded.dictionary, "toxic": n_toxic, "clean": n_clean}
            )


def _find_cue_occurrences(
    batches: Iterator[pa.RecordBatch], suspects: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each occurrence of a candidate cue with the hashes of its previous and next word."""
    for batch in iter_batch_chunks(batches):
        words = TokenizedTexts(batch["text"])
        lexical = np.stack(lexical_features(words))
        before, after = context_features(lexical[0], words.opens_text)
        feature_idx, word_idx = np.nonzero(_isin_hashes(lexical, suspects))
        columns = {
            "cue": lexical[feature_idx, word_idx],
            "before": before[word_idx],
            "after": after[word_idx],
        }
        yield pa.record_batch(
            {name: hashes.view(np.int64) for name, hashes in columns.items()}
        )


def _label_toxic_spans(
    batches: Iterator[pa.RecordBatch], lexicon: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_chunks(batches):
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        words = TokenizedTexts(
            batch["text"].take(pa.array(np.arange(len(batch)), mask=~is_toxic))
        )
        is_match = _isin_hashes(np.stack(lexical_features(words)), lexicon).any(axis=0)
        text_starts = words.text_starts[words.text_numbers[is_match]]
        starts = words.starts[is_match] - text_starts
        ends = words.ends[is_match] - text_starts
        spans = build_span_array(
            lengths_to_offsets(is_match)[words.offsets], starts, ends
        )
        yield pa.record_batch({"text": batch["text"], "spans": spans})


def _isin_hashes(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.isin(hashes.view(np.int64), targets)
