"""Assign source blocks to the slots of each shard.

Each shard's slots are derived independently from the seed, so any task can plan any shard and task
retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hourlake.llm.support.hashing import mix64

SLOTS_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, limit long"
)

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SlotPlan:
    """Slot assignments, given available (``sizes``) and target (``quotas``) words by source index."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """The number of blocks per source. A source's last block may be partial."""
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        """The number of slots per source, covering its full epochs plus the remainder."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        """The number of shards. All but the last are full."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all earlier shards combined, and for this shard.

        Recursively bisects the shard range, splitting slots between the halves with a multinomial
        sample. This randomizes each shard's mixture while keeping the totals exact.
        """
        start = 0
        end = self.shards
        offsets = np.zeros_like(self.draws)
        counts = self.draws
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _sample_capped_multinomial(
                rng, (middle - start) * self.shard_blocks, counts
            )
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a ``SLOTS_SCHEMA`` batch per shard ``id``. ``limit`` caps a slot's word count."""
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = self.source_counts(shard)
            sampled_blocks = [
                self._blocks_drawn(source, offsets[source] + np.arange(counts[source]))
                for source in np.flatnonzero(counts)
            ]
            slot_ids = np.random.default_rng([self.seed, shard]).permutation(
                counts.sum()
            )
            columns = [
                np.full(len(slot_ids), shard),
                slot_ids,
                *np.hstack(sampled_blocks),
            ]
            yield pa.record_batch(columns, names=SLOTS_SCHEMA.split()[::2])

    def _blocks_drawn(self, source: int, draw_indices: np.ndarray) -> np.ndarray:
        """Map draws to blocks. Each epoch reshuffles the full blocks; a partial block goes last."""
        size = self.sizes[source]
        epochs, positions = np.divmod(draw_indices, self.blocks[source])
        is_full = positions < size // self.block_words
        blocks = positions.copy()
        keys = mix64(mix64(epochs[is_full], self.seed), int(source))
        blocks[is_full] = permute(
            positions[is_full], int(size // self.block_words), keys
        )
        remaining_quota = (
            self.quotas[source] - epochs * size - positions * self.block_words
        )
        limits = np.minimum(remaining_quota, self.block_words)
        return np.stack([np.full(len(draw_indices), source), epochs, blocks, limits])


def permute(indices: np.ndarray, count: int, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` given by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    No lookup table is built, so ``count`` can be arbitrarily large.
    """
    half_width = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64(2**half_width - 1)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        high = values[pending] >> half_width
        low = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (mix64(low ^ keys[pending], round_no) & mask)
        values[pending] = high << half_width | low
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, total: int, capacities: np.ndarray
) -> np.ndarray:
    """Draw ``total`` samples in proportion to ``capacities``, resampling any over capacity."""
    counts = np.zeros_like(capacities)
    while shortfall := total - counts.sum():
        available = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts
