"""LSH forest parameters and MinHash signature computation.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). A text's path in each tree has ``DEPTH``
labels, each one byte of a different MinHash of its shingles. Texts with Jaccard similarity s share
the first d labels of a path with probability s^d, or slightly higher.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourlake.llm.support.batches import lengths_to_offsets, concat_ranges
from hourlake.llm.support.hashing import GOLDEN_RATIO_64, hash_words, mix64

DEPTH = 8
# Only one in 10^8 similar pairs falls this far below its expected number of matching labels.
_STANDARD_DEVIATIONS = 6


@dataclass(frozen=True)
class Forest:
    """LSH forest configuration, including the similarity threshold and target recall.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. The search runs until it has found a ``recall`` fraction of the links.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    trees: int = 40

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingles need a word"
            )
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    def miss_chance(self, similarity, depth: int):
        """Return the probability that two texts do not share a ``depth``-label prefix in any tree."""
        return (1 - similarity**depth) ** self.trees

    @property
    def depths(self) -> range:
        """Prefix lengths to search, from ``DEPTH`` down to one that meets the recall on any corpus."""
        depth = DEPTH
        while self.miss_chance(self.threshold, depth) > 1 - self.recall:
            depth -= 1
        return range(DEPTH, depth - 1, -1)

    @property
    def labels(self) -> int:
        """The length of a signature, which concatenates the paths of all trees."""
        return self.trees * DEPTH

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching labels required of a candidate pair."""
        std_dev = math.sqrt(self.labels * self.threshold * (1 - self.threshold))
        return self.labels * self.threshold - _STANDARD_DEVIATIONS * (std_dev + 1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and the count per text.

        Texts are lowercased and split on whitespace. A text shorter than ``shingle_words`` produces
        a single shingle of all its words, and a blank text produces none.
        """
        hashes, word_counts = hash_words(pc.utf8_lower(texts))
        counts = np.minimum(
            word_counts, np.maximum(word_counts - self.shingle_words + 1, 1)
        )
        text_starts = lengths_to_offsets(word_counts)
        starts = concat_ranges(text_starts[:-1], counts)
        text_ends = np.repeat(text_starts[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            word_hashes = hashes.take(starts + i, mode="clip") * (
                starts + i < text_ends
            )
            shingles = shingles * np.uint64(GOLDEN_RATIO_64) + word_hashes

        shingles = mix64(shingles)
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a MinHash signature row for each of the ``shingle_sets``; empty sets get zeros."""
        values = shingles.astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = mix64(np.arange(self.labels)).astype(np.uint32) | 1
        min_hashes = np.empty((self.labels, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for label, multiplier in enumerate(multipliers):
            min_hashes[label] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        signatures = np.zeros((len(sizes), self.labels), np.uint8)
        signatures[sizes > 0] = mix64(min_hashes).astype(np.uint8).T
        return signatures
