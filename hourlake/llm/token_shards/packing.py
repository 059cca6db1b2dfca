"""Best-fit-decreasing packing of documents into sequences.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A document is split only
if it exceeds the sequence length, and no tokens are dropped.
"""

from typing import NamedTuple

import numpy as np

from hourlake.llm.support.batches import lengths_to_offsets, concat_ranges


class PackedSequences(NamedTuple):
    """Packed sequences, one per row of ``input_ids`` and ``position_ids``, with segment metadata.

    Position ids restart at 0 in each segment and are 0 for padding. Row ``r`` holds the segments
    ``row_offsets[r]:row_offsets[r + 1]``. For each segment, ``segment_ends`` is its exclusive end
    column, ``doc_numbers`` its document index, and ``doc_offsets`` its token offset in that document.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    row_offsets: np.ndarray
    segment_ends: np.ndarray
    doc_numbers: np.ndarray
    doc_offsets: np.ndarray


class CapacityTree:
    """Max segment tree that indexes open rows by remaining capacity.

    Leaves represent capacities rather than rows, so lookups are logarithmic in the sequence length
    regardless of the number of open rows.
    """

    def __init__(self, max_capacity: int):
        self._leaves = 1 << max_capacity.bit_length()
        self._largest_below = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, row: int, capacity: int) -> None:
        """Add a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the best-fit ``(row, capacity)`` for ``size``, or None if no row fits."""
        if self._largest_below[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest_below[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        tree = self._largest_below
        node = self._leaves + capacity
        tree[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a row and start column. Sizes must be between 1 and ``length``."""
    rows = np.zeros_like(sizes)
    columns = np.zeros_like(sizes)
    open_rows, row_count = CapacityTree(length), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        row, capacity = open_rows.take(size) or (row_count, length)
        rows[item], columns[item], row_count = (
            row,
            length - capacity,
            max(row_count, row + 1),
        )
        if capacity > size:
            open_rows.put(row, capacity - size)
    return rows, columns


def pack(
    documents: list[np.ndarray], length: int, pad_token_id: int
) -> PackedSequences:
    """Pack one or more tokenized documents into sequences of ``length`` tokens."""
    doc_lengths = np.array([len(ids) for ids in documents])
    n_segments = -(-doc_lengths // length)
    doc_indices = np.repeat(np.arange(len(documents)), n_segments)
    offsets = concat_ranges(0, n_segments) * length
    sizes = np.minimum(doc_lengths[doc_indices] - offsets, length)
    rows, columns = best_fit_decreasing(sizes, length)

    positions = np.arange(length, dtype=np.min_scalar_type(length))
    input_ids = np.full((rows.max() + 1, length), pad_token_id, documents[0].dtype)
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    segments = np.column_stack([rows, columns, sizes, doc_indices, offsets])
    for row, column, size, doc_index, offset in segments.tolist():
        input_ids[row, column : column + size] = documents[doc_index][
            offset : offset + size
        ]
        position_ids[row, column : column + size] = positions[:size]

    order = np.lexsort((columns, rows))
    segment_metadata = ((columns + sizes)[order], doc_indices[order], offsets[order])
    return PackedSequences(
        input_ids,
        position_ids,
        lengths_to_offsets(np.bincount(rows)),
        *segment_metadata,
    )
