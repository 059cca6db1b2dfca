"""Cluster near-duplicate documents as connected components of a similarity graph.

Exact duplicates are counted and collapsed to one text before any comparison, so the comparison cost
does not depend on the number of copies. Every pair of distinct near-duplicate texts is counted,
which takes quadratic time; that work is distributed across tasks and emits no per-pair rows.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.near_duplicates.forest import Forest
from hourlake.llm.near_duplicates.search import find_links
from hourlake.llm.support.batches import iter_batch_chunks
from hourlake.llm.support.documents import WORD_PATTERN, fingerprint, null_to_empty
from hourlake.operators.graphs import connected_components
from hourlake.operators.salting import lookup_join, with_key_totals
from hourlake.session import save_working_copy

DEFAULT_FOREST = Forest()


def near_duplicate_classes(
    docs: DataFrame, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    ``class_id`` is the smallest id in the cluster. ``n_links`` counts the other rows with similar
    text, including exact duplicates and duplicate rows. Null and blank texts never match. Rows with
    a null id are linked as usual, but ignored when choosing the ``class_id``.
    """
    clusters = _cluster_texts(docs, forest)
    lookup = clusters.select(
        "key.fingerprint", F.col("leader.doc_id").alias("class_id"), "n_links"
    )
    doc_keys = docs.select(_document_key().alias("key")).select("key.*")
    return lookup_join(doc_keys, lookup, ["fingerprint"], clusters.count()).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def remove_near_duplicates(
    docs: DataFrame, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_classes``.

    Null ids sort last, and ties are broken by a content hash. Rows with null or blank text are
    always kept.
    """
    clusters = _cluster_texts(docs, forest)
    keyed_docs = docs.select(
        F.struct("*").alias("document"), _document_key().alias("key")
    )
    leaders = clusters.select("key.fingerprint", "leader")
    joined = lookup_join(
        keyed_docs.select("*", "key.fingerprint"),
        leaders,
        ["fingerprint"],
        clusters.count(),
    )
    min_hash_doc = F.min_by(
        "document", F.xxhash64(F.col("document").cast("string"))
    ).alias("document")
    deduplicated = joined.filter("key = leader").groupBy("key").agg(min_hash_doc)
    return (
        joined.filter("leader IS NULL")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def _document_key() -> Column:
    return F.struct("doc_id", fingerprint(null_to_empty("text")).alias("fingerprint"))


def _cluster_texts(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return each linked text's first row ``key``, cluster ``leader`` key and ``n_links``."""
    non_blank_docs = docs.filter(null_to_empty("text").rlike(WORD_PATTERN))
    contents = non_blank_docs.select(
        _document_key().alias("key"), F.make_valid_utf8("text").alias("text")
    )
    texts = save_working_copy(_deduplicate_texts(contents, forest), "signatures")
    links = save_working_copy(find_links(texts, contents, forest), "links")

    components = connected_components(
        links.select("text_id", "linked_id").toDF("a", "b")
    )
    linked_texts = (
        texts.select("text_id", "key", "copies")
        .join(
            links.groupBy("text_id").agg(F.sum("links").alias("links")),
            "text_id",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .filter("n_links > 0")
        .join(components.toDF("text_id", "component"), "text_id", "left")
        .select("key", "n_links", F.coalesce("component", "text_id").alias("component"))
    )
    leader = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key")).alias(
        "leader"
    )
    clusters = with_key_totals(
        save_working_copy(linked_texts, "linked-texts"), ["component"], leader
    )
    return save_working_copy(clusters.select("key", "leader", "n_links"), "classes")


def _deduplicate_texts(contents: DataFrame, forest: Forest) -> DataFrame:
    schema = f"key {contents.schema['key'].dataType.simpleString()}, size long, signature binary"
    return (
        contents.mapInArrow(partial(_compute_signatures, forest=forest), schema)
        .groupBy("key.fingerprint", "size", "signature")
        .agg(F.min("key.doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .select(
            F.monotonically_increasing_id().alias("text_id"),
            F.struct("doc_id", "fingerprint").alias("key"),
            "copies",
            "size",
            "signature",
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_chunks(batches):
        shingles, sizes = forest.shingle_sets(batch["text"])
        signatures = [labels.tobytes() for labels in forest.signatures(shingles, sizes)]
        yield pa.record_batch(
            {"key": batch["key"], "size": sizes, "signature": signatures}
        )
