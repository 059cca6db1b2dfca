"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that a chunk's per-character arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each under ``limit`` in size excluding its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def raw_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all texts."""
    values = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def iter_text_chunks(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield texts in chunks of about ``SLICE_BYTES``, never splitting an individual text."""
    for texts in columns:
        yield from (
            texts[chunk] for chunk in chunk_by_size(byte_sizes(texts), SLICE_BYTES)
        )


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks containing about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in chunk_by_size(byte_sizes(batch["text"]), limit)
        )


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` on group boundaries, yielding ``(batch, group_offsets)``.

    The caller must ensure that each group fits in memory.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = _find_group_starts(rows, keys)
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], group_starts
        pending = [rows[group_starts[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_span_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """A column of type ``array<struct<start: long, end: long>>``."""
    return build_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def _find_group_starts(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(len(rows), bool)
    for key in keys:
        codes = rows[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start |= np.diff(codes, prepend=-1) != 0
    return np.flatnonzero(is_group_start)
