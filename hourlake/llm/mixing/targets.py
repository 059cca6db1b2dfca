"""Compute the target word count for each source in a mix."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

Source = str | None


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by code point, with nulls last."""
    return sorted(sources, key=lambda source: (source is None, source))


def cycling_weights(
    sources: Iterable[Source], weights: Sequence[float] = (1, 2, 3)
) -> dict[Source, float]:
    """Assign ``weights`` to the sorted sources in round-robin order."""
    return dict(zip(sort_sources(sources), cycle(weights)))


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess over a cap is redistributed to the other sources by weight. A source without a weight
    gets a target of zero. If every source is capped, the targets sum to less than ``total``.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights may not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets
