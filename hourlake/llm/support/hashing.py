"""Vectorized 64-bit hashing of the words in a text column."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourlake.llm.support.batches import (
    byte_sizes,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a seeded pseudorandom bijection on 64-bit values."""
    values = values.astype(np.uint64) + np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word hashes and per-text word counts (0 for null)."""
    padded = pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    data = np.append(raw_bytes(padded), np.full(8, ord(" "), np.uint8))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_space))
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each offset, mixed with the remaining word length."""
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (uint64_view[offsets] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets(byte_sizes(padded)))
    )
