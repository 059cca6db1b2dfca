"""Train the tagger on labelled spans and apply it to full documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourlake.llm.support.batches import (
    iter_batch_chunks,
    lengths_to_offsets,
    concat_ranges,
    build_span_array,
    iter_text_chunks,
)
from hourlake.llm.support.documents import sample_labelled_documents
from hourlake.llm.support.hashing import mix64
from hourlake.llm.toxicity.crf import Tagger
from hourlake.llm.toxicity.features import word_features
from hourlake.llm.toxicity.span_labels import infer_spans
from hourlake.llm.toxicity.words import TokenizedTexts
from hourlake.session import cut_lineage

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 50_000
MAX_TRAINING_WINDOWS = 16_000

_WINDOW_WORDS = 16
_SAMPLING_PASSES = 2
# Labelled texts are coalesced to at most this many partitions, each of which samples windows.
_TRAINING_TASKS = 16
# Sampling weight of a correctly tagged window. Prediction error adds up to 1.
_EASY_WEIGHT = 0.001
# Training suppresses the marginals in clean texts, so candidate words use a lower threshold.
_SUSPICION_THRESHOLD = 0.05

_WINDOW_SCHEMA = pa.schema(
    {"rank": pa.float64(), "text": pa.string(), "tag_bits": pa.int64()}
)


@dataclass(frozen=True)
class Scorer:
    """A tagger plus ``lone_word``, the probability that a text with a single toxic word is toxic.

    A text's score interpolates from its second-highest word marginal to its highest by
    ``lone_word``. Surrounding non-toxic text therefore neither dilutes nor inflates the score.
    """

    tagger: Tagger
    lone_word: float = 1.0


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_windows: int = MAX_TRAINING_WINDOWS,
) -> Scorer:
    """Train a scorer on up to ``max_documents`` documents using ``labels`` (``doc_id``, ``toxic``).

    Features come from the document text only. Unless there are both toxic and clean examples, the
    scorer flags nothing.
    """
    sample_df = sample_labelled_documents(docs, labels, "toxic", max_documents)
    sample_df = cut_lineage(sample_df.distinct().coalesce(_TRAINING_TASKS))
    tagger = fit_tagger(infer_spans(sample_df), max_windows)
    candidate_spans = toxicity("text", Scorer(tagger), _SUSPICION_THRESHOLD)["spans"]
    toxic_rate = (F.count_if("label") + 1) / (F.count("*") + 2)
    return Scorer(
        tagger, sample_df.where(F.size(candidate_spans) == 1).agg(toxic_rate).first()[0]
    )


def fit_tagger(
    labelled_df: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS
) -> Tagger:
    """Fit a tagger on labelled ``spans`` (``start``, ``end``, as code point offsets in ``text``).

    Training uses at most ``max_windows`` distinct 16-word windows. Each sampling pass favours the
    current tagger's errors (hard example mining): first the spans, then words that resemble them.
    """
    # Materialize first, since spans computed in Python would need a second Python worker per task.
    labelled_df = cut_lineage(
        labelled_df.select(F.make_valid_utf8("text").alias("text"), "spans")
    )
    tagger = Tagger.untrained()
    samples = []
    sample_size = max_windows // _SAMPLING_PASSES
    for seed in range(_SAMPLING_PASSES):
        sampler = partial(_sample_windows, tagger=tagger, count=sample_size, seed=seed)
        candidates_df = labelled_df.coalesce(_TRAINING_TASKS).mapInArrow(
            sampler, from_arrow_schema(_WINDOW_SCHEMA)
        )
        samples.append(_select_lowest_ranked(candidates_df.toArrow(), sample_size))
        windows = pa.concat_tables(samples)
        words = TokenizedTexts(windows["text"].combine_chunks())
        bits = np.repeat(windows["tag_bits"].to_numpy(), words.counts) >> concat_ranges(
            0, words.counts
        )
        tagger = Tagger.fit(word_features(words), words.opens_text, bits & 1 == 1)
    return tagger


def toxicity(
    text: Column | str, scorer: Scorer, threshold: float = THRESHOLD
) -> Column:
    """Return a struct column with the text's ``score`` and toxic ``spans`` (``start``, ``end``).

    The score is between 0 and 1. Spans are code point ranges of consecutive words whose marginals
    are at least ``threshold``. Null texts and texts without words score 0 and have no spans.
    """

    @F.arrow_udf("struct<score: double, spans: array<struct<start: long, end: long>>>")
    def tag_toxic_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _tag_texts(texts, scorer, threshold) for texts in iter_text_chunks(batches)
        )

    return tag_toxic_words(F.make_valid_utf8(text))


def remove_toxic_documents(
    docs: DataFrame, scorer: Scorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``. Rows are scored independently."""
    return docs.where(toxicity("text", scorer, threshold)["score"] < threshold)


def _tag_texts(texts: pa.Array, scorer: Scorer, threshold: float) -> pa.Array:
    words = TokenizedTexts(texts)
    is_text_start = words.opens_text
    text_indices = words.text_numbers
    marginals = scorer.tagger.marginals(word_features(words), is_text_start)
    text_marginals = np.split(marginals, words.offsets[1:-1])
    second, highest = np.array(
        [np.partition(np.append(probs, [0, 0]), -2)[-2:] for probs in text_marginals]
    ).T
    scores = second + scorer.lone_word * (highest - second)

    is_toxic = marginals >= threshold
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_text_start
    is_span_start = is_toxic & ~continues_span
    is_span_end = is_toxic & ~np.roll(continues_span, -1)
    text_starts = words.text_starts[text_indices[is_span_start]]
    starts = words.starts[is_span_start] - text_starts
    ends = words.ends[is_span_end] - text_starts
    spans = build_span_array(
        lengths_to_offsets(is_span_start)[words.offsets], starts, ends
    )
    return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def _sample_windows(
    batches: Iterator[pa.RecordBatch], tagger: Tagger, count: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Reservoir-sample up to ``count`` windows from a partition, weighted by prediction error."""
    reservoir = _WINDOW_SCHEMA.empty_table()
    for batch in iter_batch_chunks(batches):
        if not len(words := TokenizedTexts(batch["text"])):
            continue
        features = word_features(words)
        tags = _spans_to_tags(words, batch["spans"])
        errors = np.abs(tagger.marginals(features, words.opens_text) - tags)

        positions = concat_ranges(0, words.counts) % _WINDOW_WORDS
        window_starts = np.flatnonzero(positions == 0)
        window_hashes = np.add.reduceat(
            mix64(features[0] + positions.view(np.uint64)), window_starts
        )
        uniform = (mix64(window_hashes, seed) + 0.5) / 2**64
        ranks = -np.log(uniform) / (
            _EASY_WEIGHT + np.maximum.reduceat(errors, window_starts).round(3)
        )
        bounds = zip(
            words.starts[window_starts],
            words.ends[np.roll(window_starts, -1) - 1],
            strict=True,
        )
        texts = [words.joined[start:end] for start, end in bounds]
        candidates = pa.table(
            [ranks, texts, np.add.reduceat(tags << positions, window_starts)],
            _WINDOW_SCHEMA,
        )
        reservoir = _select_lowest_ranked(
            pa.concat_tables([reservoir, candidates]), count
        )
    yield from reservoir.to_batches()


def _select_lowest_ranked(windows: pa.Table, count: int) -> pa.Table:
    """Deduplicate by rank and keep the ``count`` lowest. Identical windows have the same rank."""
    return windows.take(
        np.unique(windows["rank"].to_numpy(), return_index=True)[1][:count]
    )


def _spans_to_tags(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that overlap a span in their text."""
    text_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    text_starts = words.text_starts[text_indices]
    text_ends = words.text_starts[text_indices + 1]
    starts, ends = (
        (text_starts + spans.flatten().field(name).fill_null(0).to_numpy()).clip(
            text_starts, text_ends
        )
        for name in ("start", "end")
    )
    depth_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(
        depth_deltas,
        np.searchsorted(words.ends, starts[starts < ends], side="right"),
        1,
    )
    np.add.at(depth_deltas, np.searchsorted(words.starts, ends[starts < ends]), -1)
    return np.cumsum(depth_deltas[:-1]) > 0
