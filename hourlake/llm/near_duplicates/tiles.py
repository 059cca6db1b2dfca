"""Task-local pairwise comparison of the texts under a trie node.

A node's texts are partitioned into blocks of bounded size. A tile pairs a block with itself or with
another block, so a large node can be spread over any number of tasks. Each pair of texts is assigned
to the single node where their paths match best, so it is compared only once. Pairs are never emitted
from the task: a tile outputs at most one row per text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hourlake.llm.near_duplicates.forest import DEPTH, Forest
from hourlake.llm.support.batches import (
    iter_batch_chunks,
    concat_ranges,
    raw_bytes,
    chunk_by_size,
    iter_text_chunks,
    iter_group_aligned_batches,
)

TILE_KEY = ("tree", "prefix", "first_block", "second_block")
MEMBER_KEY = (*TILE_KEY, "block", "text_id")

_PAIRS_PER_BATCH = 20_000
_BITMAP_BYTES_PER_BATCH = 8 * 1024 * 1024


def screen(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    """Yield the members of sorted tiles that are in a candidate pair, using signatures only.

    ``links`` counts the candidates whose estimated similarity meets the threshold. ``missed[d]`` is
    their contribution to the Horvitz-Thompson estimate of links missed by prefixes of d labels.
    """
    similarity = np.arange(forest.labels + 1) / forest.labels
    meets_threshold = similarity >= forest.threshold
    miss_probs = (
        forest.miss_chance(similarity, depth) * meets_threshold
        for depth in range(DEPTH + 1)
    )
    weights = np.column_stack(
        [meets_threshold, *(prob / (1 - prob) for prob in miss_probs)]
    )

    for members, tile_offsets in iter_group_aligned_batches(batches, TILE_KEY):
        has_candidate = np.zeros(len(members), bool)
        totals = np.zeros((len(members), weights.shape[1]))
        for left, right, match_counts in _generate_candidate_pairs(
            members, tile_offsets, forest
        ):
            has_candidate[left] = has_candidate[right] = True
            np.add.at(totals, left, weights[match_counts])
        candidates = members.select(MEMBER_KEY).filter(has_candidate)
        totals = totals[has_candidate]
        missed = pa.array(list(totals[:, 1:]), pa.list_(pa.float64()))
        yield candidates.append_column("links", pa.array(totals[:, 0])).append_column(
            "missed", missed
        )


def verify(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    """Verify candidates in sorted tiles by exact Jaccard similarity and yield the linked members.

    ``links`` counts the linked documents, including their exact duplicates. ``linked_id`` identifies
    the root text of the member's connected component within the tile.
    """
    for members, tile_offsets in iter_group_aligned_batches(
        iter_batch_chunks(batches), TILE_KEY
    ):
        links = [
            _find_tile_links(members[start:end], forest)
            for start, end in pairwise(tile_offsets)
        ]
        yield pa.record_batch(
            list(np.hstack(links)), names=["text_id", "linked_id", "links"]
        )


def _generate_candidate_pairs(
    members: pa.RecordBatch, tile_offsets: np.ndarray, forest: Forest
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices and matching label counts for the candidate pairs assigned to each tile."""
    labels = raw_bytes(members["signature"]).reshape(len(members), forest.labels)
    paths = labels.copy().view(">u8").astype(np.uint64)
    tree, depth, size, block, first_block, second_block = (
        members[name].to_numpy()
        for name in ("tree", "depth", "size", "block", "first_block", "second_block")
    )
    rows = np.arange(len(members))
    tree_path = paths[rows, tree]
    is_diagonal = first_block == second_block
    place_values = np.uint64(256) ** np.arange(DEPTH, dtype=np.uint64)

    n_pairs = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - rows - 1
    for chunk in chunk_by_size(n_pairs, _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], n_pairs[chunk])
        right = concat_ranges(rows[chunk] + 1, n_pairs[chunk])
        suffix_length = np.searchsorted(
            place_values, tree_path[left] ^ tree_path[right], side="right"
        )
        sizes = size[left], size[right]
        mask = (DEPTH - suffix_length == depth[left]) & (
            is_diagonal[left] | (block[left] != block[right])
        )
        mask &= np.minimum(*sizes) / np.maximum(*sizes) >= forest.threshold
        left, right = left[mask], right[mask]

        is_best_tree = (paths[left] ^ paths[right]).argmin(axis=1) == tree[left]
        left = left[is_best_tree]
        right = right[is_best_tree]
        match_counts = np.count_nonzero(labels[left] == labels[right], axis=1)
        is_candidate = match_counts >= forest.least_agreement
        yield left[is_candidate], right[is_candidate], match_counts[is_candidate]


def _find_tile_links(tile: pa.RecordBatch, forest: Forest) -> np.ndarray:
    shingle_sets = [
        forest.shingle_sets(texts) for texts in iter_text_chunks([tile["text"]])
    ]
    shingles, sizes = map(np.concatenate, zip(*shingle_sets, strict=True))
    left, right, _ = np.hstack(
        list(_generate_candidate_pairs(tile, np.array([0, len(tile)]), forest))
    )

    overlaps = _count_shared_shingles(shingles, sizes, left, right)
    is_similar = overlaps / (sizes[left] + sizes[right] - overlaps) >= forest.threshold
    src = np.concatenate([left[is_similar], right[is_similar]])
    dst = np.concatenate([right[is_similar], left[is_similar]])

    ids = tile["text_id"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    np.add.at(links, src, tile["copies"].to_numpy()[dst])
    return np.stack([ids, ids[_find_component_roots(len(tile), src, dst)], links])[
        :, links > 0
    ]


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using per-text bitmaps of the non-unique shingles."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    bit_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]].astype(np.uint64)
    bitmaps = np.zeros((len(sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    np.bitwise_or.at(
        bitmaps, (text_indices, bit_indices // 64), np.uint64(1) << bit_indices % 64
    )

    overlaps = np.zeros(len(left), np.int64)
    for chunk in chunk_by_size(
        np.full(len(left), bitmaps[0].nbytes), _BITMAP_BYTES_PER_BATCH
    ):
        overlaps[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return overlaps


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each of ``count`` rows to the lowest index in its component. Edges must be symmetric."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        for _ in range(count.bit_length()):
            roots = roots[roots]
    return roots
