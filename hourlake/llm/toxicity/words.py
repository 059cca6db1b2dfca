"""Vectorized word tokenization with code point offsets and word, prefix and suffix hashes."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourlake.llm.support.batches import lengths_to_offsets, raw_bytes
from hourlake.llm.support.hashing import GOLDEN_RATIO_64, mix64

_NON_WORD_PATTERN = r"[^\pL\pM\pN ]"
_GOLDEN_RATIO_64_INVERSE = pow(GOLDEN_RATIO_64, -1, 2**64)


class TokenizedTexts:
    """Texts split into lowercase words (runs of letters, marks and digits). Nulls have no words.

    A word is ``joined[start:end]``, and text ``i`` contains the words ``offsets[i]:offsets[i + 1]``.
    In ``joined``, text ``i`` starts at ``text_starts[i]`` and keeps its length in code points.
    """

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.fill_null("")), _NON_WORD_PATTERN, " "
        )
        normalized = pc.binary_replace_slice(normalized, 0, 0, " ")
        self.joined = raw_bytes(normalized).tobytes().decode() + " "
        self.text_starts = lengths_to_offsets(pc.utf8_length(normalized).to_numpy()) + 1

        code_points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(np.diff(code_points == ord(" "))) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        # Prefix sums of a polynomial rolling hash let us hash any substring in constant time.
        self._sums = np.cumsum(_powers(GOLDEN_RATIO_64, len(code_points)) * code_points)
        self._inverse_powers = _powers(_GOLDEN_RATIO_64_INVERSE, len(code_points))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def opens_text(self) -> np.ndarray:
        """A boolean mask marking the first word of each text."""
        return np.diff(self.text_numbers, prepend=-1) != 0

    def hashes(self, first: int | None = None, last: int | None = None) -> np.ndarray:
        """Hash each word, or only its prefix of length ``first`` or suffix of length ``last``."""
        starts = np.maximum(self.starts, self.ends - last) if last else self.starts
        ends = np.minimum(self.ends, self.starts + first) if first else self.ends
        raw_hashes = (
            self._sums[ends - 1] - self._sums[starts - 1]
        ) * self._inverse_powers[starts]
        return mix64(raw_hashes, seed=(first or 0) - (last or 0))


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``count`` consecutive powers of ``base`` modulo 2**64.

    Uses the outer product of two small tables, which is faster than one long cumulative product.
    """
    table_size = math.isqrt(count) + 1
    low, high = (
        np.cumprod(np.full(table_size, pow(base, step, 2**64), np.uint64))
        for step in (1, table_size)
    )
    return np.outer(high * np.uint64(pow(base, -table_size, 2**64)), low).ravel()[
        :count
    ]
