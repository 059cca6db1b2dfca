"""Similarity self-join of distinct texts: bottom-up LSH forest search, then candidate verification.

Each trie is represented by its sorted paths, so a node's texts are consecutive rows with the same
prefix. The search starts with texts that share a full path and shortens the prefix one label at a
time across all trees. After each level, it estimates the number of missed links from the observed
similarities and stops once the target recall is reached. A corpus of very similar duplicates
therefore never visits the large nodes near the roots.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.near_duplicates.forest import DEPTH, Forest
from hourlake.llm.near_duplicates.tiles import MEMBER_KEY, TILE_KEY, screen, verify
from hourlake.operators.frames import broadcast_if_few_rows, union_by_name
from hourlake.operators.salting import key_totals, salted_join
from hourlake.session import save_working_copy

log = logging.getLogger(__name__)

# Target block size: about BLOCK_TEXTS texts, or fewer if their shingles exceed BLOCK_SHINGLES.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 250_000

_NODE_KEY = ["tree", "prefix"]
_SCREENED_SCHEMA = (
    "tree int, prefix binary, first_block long, second_block long, block long, text_id long, "
    "links double, missed array<double>"
)


def find_links(texts: DataFrame, contents: DataFrame, forest: Forest) -> DataFrame:
    """Return ``text_id``, ``linked_id`` and ``links`` rows; sum ``links`` to get a text's total.

    ``texts`` has one row per distinct text: ``text_id``, ``key``, ``copies``, ``size`` and
    ``signature``. ``contents`` maps each ``key`` to its ``text``.
    """
    candidates = _search_bottom_up(_find_branch_nodes(texts, forest), texts, forest)
    candidate_rows = texts.join(candidates, "text_id", "left_semi")
    candidate_keys = save_working_copy(
        candidate_rows.select("key", "text_id"), "candidate-texts"
    )
    candidate_texts = contents.join(
        broadcast_if_few_rows(candidate_keys, candidate_keys.count()), "key"
    )
    candidate_texts = candidate_texts.select("text_id", "text").dropDuplicates(
        ["text_id"]
    )
    members = candidate_texts.join(texts.drop("key"), "text_id").join(
        candidates, "text_id"
    )
    return _partition_by_tile(members).mapInArrow(
        partial(verify, forest=forest), "text_id long, linked_id long, links long"
    )


def _find_branch_nodes(texts: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per text and branch node on its path, with the node's ``blocks`` count."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree")
    path = F.substring("signature", F.col("tree") * DEPTH + 1, DEPTH).alias("path")

    def explode_paths(df: DataFrame) -> DataFrame:
        return df.select("*", trees).select("text_id", "size", "tree", path)

    # Most texts do not share even their shortest prefixes, so filter them out first.
    node_hash = F.xxhash64("tree", F.substring("path", 1, forest.depths[-1])).alias(
        "node"
    )
    text_nodes = explode_paths(texts.filter("size > 0")).select("text_id", node_hash)
    shared_nodes = save_working_copy(
        key_totals(text_nodes, ["node"]).filter("key_rows > 1"), "shared-nodes"
    )
    colliding = salted_join(
        text_nodes, shared_nodes.select("node"), ["node"], shared_nodes
    ).select("text_id")
    colliding = save_working_copy(
        texts.join(colliding, "text_id", "left_semi"), "close-texts"
    )

    depth = F.col("depth")
    next_label = F.xxhash64(F.substring("path", depth + 1, 1))
    prefixes = explode_paths(colliding).withColumn(
        "depth", F.explode(F.lit(list(forest.depths)))
    )
    prefixes = prefixes.withColumn("prefix", F.substring("path", 1, depth))
    child = F.when(depth == DEPTH, F.col("text_id")).otherwise(next_label)
    nodes = key_totals(
        prefixes,
        _NODE_KEY,
        F.sum("size").alias("shingles"),
        (F.min(child) < F.max(child)).alias("parts"),
    )
    nodes = nodes.filter("parts").select(
        *_NODE_KEY, "key_rows", _block_count().alias("blocks")
    )
    nodes = save_working_copy(nodes, "trie-nodes")
    branch_nodes = salted_join(
        prefixes.select(*_NODE_KEY, "text_id"), nodes.drop("key_rows"), _NODE_KEY, nodes
    )
    return save_working_copy(branch_nodes, "trie-forks")


def _block_count() -> Column:
    text_count = F.col("key_rows")
    shingle_count = F.col("shingles")
    return F.least(
        text_count,
        F.ceil(F.greatest(text_count / BLOCK_TEXTS, shingle_count / BLOCK_SHINGLES)),
    )


def _search_bottom_up(
    branch_nodes: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Return tile members with candidates, shortening prefixes until the target recall is met."""
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        branch_nodes.join(texts.select("text_id", "size", "signature"), "text_id")
        .withColumns({"block": block, "other": other_block})
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
        .select(*MEMBER_KEY, "size", "signature")
    )
    levels: list[DataFrame] = []
    for depth in forest.depths:
        level = _partition_by_tile(members.filter(F.length("prefix") == depth))
        screened = level.mapInArrow(partial(screen, forest=forest), _SCREENED_SCHEMA)
        levels.append(save_working_copy(screened, "trie-level"))
        recall = _estimate_recall(union_by_name(levels), depth, forest)
        log.info(
            "prefixes of %d labels find an estimated %.8f of all links", depth, recall
        )
        if recall >= forest.recall:
            break
    return union_by_name(levels).select(*MEMBER_KEY)


def _estimate_recall(screened: DataFrame, depth: int, forest: Forest) -> float:
    """Estimate recall, adding one pseudo-link at the threshold to avoid stopping on few matches."""
    totals = screened.agg(F.sum("links"), F.sum(F.col("missed")[depth])).first()
    found, missed = (total or 0 for total in totals)
    return (found + 1 - forest.miss_chance(forest.threshold, depth)) / (
        found + 1 + missed
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    sorted_members = members.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    return sorted_members.withColumn("depth", F.length("prefix"))
