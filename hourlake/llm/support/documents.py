"""Helpers to tokenize, key and sample documents, and to join operator results back to them."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.frames import broadcast_if_small
from hourlake.session import save_working_copy

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CONTROL_WHITESPACE = "\t\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces. Null becomes an empty string."""
    text = null_to_empty(text)
    has_control_chars = reduce(operator.or_, map(text.contains, _CONTROL_WHITESPACE))
    normalized = F.when(
        has_control_chars,
        F.translate(text, _CONTROL_WHITESPACE, " " * len(_CONTROL_WHITESPACE)),
    )
    return normalized.otherwise(text)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null becomes an empty array."""
    # Splitting on a single character is much faster than regex matching.
    single_line = F.replace(normalize_whitespace(text), F.lit("\n"), F.lit(" "))
    return F.array_remove(F.split(single_line, " "), "")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null becomes an empty array."""
    return F.coalesce(F.split(text, "\n"), F.array())


def fingerprint(value: Column | str) -> Column:
    """Hash a string or binary value to 16 bytes, making collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a join and sort key for documents that tolerates null or duplicate ids.

    Rows with the same ``doc_id`` and ``text`` have the same key. Null ids sort first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and left join ``results`` on ``key``.

    The struct prevents name collisions between the caller's columns and the operator's.
    """
    results = broadcast_if_small(save_working_copy(results, "findings"))
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key().alias("key")
    )
    return keyed_docs.join(results, "key", "left")


def apply_document_updates(
    joined: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Unwrap the rows from ``join_document_results``, adding or replacing the ``updates`` columns.

    If there is an ``n_chars`` column, it is recomputed from the text.
    """
    document = F.col("document")
    for name, value in updates.items():
        document = document.withField(name, value)
    docs = joined.select(F.inline(F.array(document)))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def sample_by_hash(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return up to ``count`` rows with the lowest hash of ``key``.

    A prefilter keeps about twice that many rows, so tasks do not each emit ``count`` candidates.
    """
    scaled_hash = F.xxhash64(key) / 2.0**64 + 0.5
    cutoff = (2 * count + 50) / max(df.count(), 1)
    return df.filter(scaled_hash <= cutoff).orderBy(scaled_hash, key).limit(count)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids and return their documents' ``text`` and boolean ``label``.

    Ids are sampled by hash, so the result is deterministic. Null ids and labels are excluded, and an
    id with multiple labels takes the maximum.
    """
    labelled_ids = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids = sample_by_hash(labelled_ids, "doc_id", max_rows)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .drop("doc_id")
    )
