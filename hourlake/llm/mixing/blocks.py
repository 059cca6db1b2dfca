"""Pack each source into blocks and join the blocks to their assigned shard slots.

A source's documents are concatenated in pseudorandom order and split every ``block_words`` words.
Planning shuffles only metadata; the text is joined in once, when a result needs it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.functions.basics import bind, integer_divide
from hourlake.llm.mixing.slots import SLOTS_SCHEMA, SlotPlan
from hourlake.llm.mixing.targets import Source, allocate_capped_targets, sort_sources
from hourlake.llm.support.documents import (
    WORD_PATTERN,
    apply_document_updates,
    split_words,
)
from hourlake.llm.support.running_totals import with_exclusive_running_total
from hourlake.operators.frames import create_small_dataframe
from hourlake.session import save_working_copy

Weights = Mapping[Source, float]

BLOCK_WORDS = 2048
SHARD_BLOCKS = 8192
# Sources are collected to the driver for planning and then broadcast, so their number is capped.
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = "source string, source_no long, source_size long, target double"
_SPACE = r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class Mix:
    """A weighted mix of ``docs``, available as a usage report, as blocks or as documents.

    ``laid_out`` has one row per document; ``before`` is its word offset within its source.
    ``spans`` maps ``n_words`` of a document, from ``first_word``, to a ``shard`` and ``slot``.
    """

    docs: DataFrame
    laid_out: DataFrame
    spans: DataFrame

    def account(self) -> DataFrame:
        """Return the number of words ``taken`` from each row of ``docs``, including repeats.

        Also includes ``doc_id``, ``size``, ``source``, ``source_size`` and ``target``.
        """
        join_keys = ["source_no", "before", "size"]
        sampled_counts = self.spans.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        usage = self.laid_out.join(sampled_counts, join_keys, "left").fillna(0, "taken")
        return usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "key.source"
        )

    def blocks(self) -> DataFrame:
        """Return the ``source``, ``doc_ids`` and ``words`` for each ``shard`` and ``slot``."""

        def attach_words(words: Column) -> Column:
            return F.transform(
                "spans", lambda span: span.withField("words", _slice_words(words, span))
            )

        segments = self._with_documents().select(
            "key", "before", F.inline(bind(split_words("document.text"), attach_words))
        )
        segment = F.struct("before", "key.doc_id", "words")
        blocks = segments.groupBy("shard", "slot", "key.source").agg(
            F.sort_array(F.collect_list(segment)).alias("pieces")
        )
        content_cols = {
            "doc_ids": F.col("pieces.doc_id"),
            "words": F.flatten("pieces.words"),
        }
        return blocks.withColumns(content_cols).drop("pieces")

    def documents(self) -> DataFrame:
        """Return each row of ``docs`` once per source epoch that samples words from it.

        The text is unchanged unless the final, partial epoch samples only some of its blocks. In
        that case only the words in those blocks are kept, each with its trailing whitespace.
        """
        text = F.col("document.text")
        epoch = F.col("epoch")
        spans = F.filter("spans", lambda span: span["epoch"] == epoch)

        def concat_spans(words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform(spans, lambda span: _slice_words(words, span))),
                "",
            )

        sampled_count = F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
        )
        partial_text = bind(
            F.regexp_extract_all(text, F.lit(_SPACE + WORD_PATTERN + _SPACE), 0),
            concat_spans,
        )
        epochs = F.array_distinct("spans.epoch")
        is_complete = sampled_count == F.col("size")
        doc_epochs = self._with_documents().withColumn("epoch", F.explode(epochs))
        return apply_document_updates(
            doc_epochs, {"text": F.when(is_complete, text).otherwise(partial_text)}
        )

    def _with_documents(self) -> DataFrame:
        """Join each sampled ``document`` to its sorted list of ``spans``."""
        span = F.struct("epoch", "first_word", "n_words", "shard", "slot")
        spans_by_doc = self.spans.groupBy("key", "before", "size").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        keyed_docs = self.docs.select(
            _row_key(self.docs).alias("key"), F.struct("*").alias("document")
        )
        return keyed_docs.dropDuplicates(["key"]).join(spans_by_doc, "key")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    total_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) so source word counts follow ``weights``.

    ``weights`` may be a function of the list of sources. The mix contains ``total_share`` of the
    total word count and uses no word more than ``max_repeats`` times. Each source's last slot is
    truncated to meet its target to the nearest word. The same rows and ``seed`` give the same mix.

    Null is a valid source. Null and empty texts have size 0 and are never sampled. Duplicate rows
    and rows with a shared or null id count as separate documents. Empty input gives an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(total_share, max_repeats, seed) < 0:
        raise ValueError(
            "blocks and shards may not be empty, and no parameter may be negative"
        )
    spark, key = docs.sparkSession, _row_key(docs)
    doc_sizes = docs.select(
        "source", key.alias("key"), F.size(split_words("text")).cast("long")
    )
    doc_sizes = doc_sizes.toDF("source", "key", "size").withColumn(
        "draw", F.xxhash64("key", F.lit(seed))
    )
    layout = with_exclusive_running_total(doc_sizes, "source", ["draw", "key"], "size")
    layout = save_working_copy(layout.select("key", "size", "before"), "mix-layout")

    sizes = _collect_source_sizes(layout)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_capped_targets(
        sizes, weights, total_share * sum(sizes.values()), max_repeats
    )
    source_rows = [
        (source, index, sizes[source], targets[source])
        for index, source in enumerate(sizes)
    ]
    sources = F.broadcast(
        create_small_dataframe(spark, source_rows, StructType.fromDDL(_SOURCES_SCHEMA))
    )
    layout = layout.join(sources, F.col("key.source").eqNullSafe(F.col("source")))

    quotas = np.array([round(targets[source]) for source in sizes], np.int64)
    plan = SlotPlan(
        np.array([*sizes.values()], np.int64), quotas, block_words, shard_blocks, seed
    )
    slots = spark.range(plan.shards).mapInArrow(plan.slots, SLOTS_SCHEMA)
    return Mix(
        docs, layout.drop("source"), _compute_block_spans(layout, slots, block_words)
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a row key that is shared only by rows that are equal in every column."""
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    row_hash = F.xxhash64("text", F.struct(*non_text_cols).cast("string"))
    return F.struct(
        "doc_id", F.col("source").cast("string").alias("source"), row_hash.alias("hash")
    )


def _collect_source_sizes(layout: DataFrame) -> dict[Source, int]:
    totals = layout.groupBy("key.source").agg(F.sum("size"))
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return {source: sizes[source] for source in sort_sources(sizes)}


def _compute_block_spans(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Compute the word range of each document that falls within each slot's block."""
    offset = F.col("before")
    size = F.col("size")
    block_start = F.col("block") * block_words
    block_ids = F.sequence(
        integer_divide(offset, block_words),
        integer_divide(offset + size - 1, block_words),
    )
    doc_blocks = layout.filter(size > 0).withColumn("block", F.explode(block_ids))
    start = F.greatest(block_start - offset, F.lit(0))
    end = F.least(block_start + F.col("limit") - offset, size)
    # Force a merge join: Spark estimates the slots' size from their few input rows and would
    # otherwise broadcast them.
    joined = doc_blocks.join(slots.hint("merge"), ["source_no", "block"]).filter(
        end > start
    )
    doc_cols = ("key", "source_no", "before", "size")
    slot_cols = ("shard", "slot", "epoch")
    span_cols = start.alias("first_word"), (end - start).alias("n_words")
    return joined.select(*doc_cols, *slot_cols, *span_cols)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, span["first_word"].cast("int") + 1, span["n_words"].cast("int")
    )
