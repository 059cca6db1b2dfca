"""A linear-chain conditional random field (CRF) with tags 0 (non-toxic) and 1 (toxic).

Based on Lafferty, McCallum and Pereira (2001). Texts are concatenated into a single chain in which
each text's first word ignores the previous tag. The forward and backward passes multiply potential
matrices pairwise (a parallel scan), so the number of array operations is logarithmic in length.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hourlake.llm.support.minimize import minimize

# Features are hashed to this many bits, which bounds model size regardless of vocabulary size.
_FEATURE_BITS = 22
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class Tagger:
    """CRF with tag-1 ``weights`` for the hash buckets in ``slots``, and transition log-potentials."""

    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls) -> "Tagger":
        """Return a tagger that tags every word as non-toxic."""
        return cls(np.zeros(0, np.int32), np.zeros(0), np.array([[0, -_MAX_SCORE]] * 2))

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_text_start: np.ndarray,
        tags: np.ndarray,
        penalty: float = 0.1,
    ) -> "Tagger":
        """Fit a tagger to the boolean ``tags`` by maximum likelihood with an L2 ``penalty``."""
        if not tags.any():
            return cls.untrained()
        slots, weight_indices = np.unique(
            _feature_indices(features), return_inverse=True
        )
        prev_tags = np.roll(tags, 1) & ~is_text_start
        transition_counts = np.bincount(2 * prev_tags + tags, minlength=4)

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            transitions = parameters[:4]
            weights = parameters[4:]
            scores = weights[weight_indices].sum(axis=0).clip(-_MAX_SCORE, _MAX_SCORE)
            potentials = _potentials(transitions, scores, is_text_start)
            pair_probs, log_partition = _pairwise_marginals(potentials, is_text_start)
            residuals = pair_probs[:, 1].sum(axis=0) - tags
            weight_grad = sum(
                np.bincount(indices, residuals, len(weights))
                for indices in weight_indices
            )
            gradient = np.concatenate(
                [pair_probs.sum(axis=2).ravel() - transition_counts, weight_grad]
            )
            loss = (
                log_partition
                - scores[tags].sum()
                - (transitions * transition_counts).sum()
            )
            return (
                loss + penalty / 2 * (parameters**2).sum(),
                gradient + penalty * parameters,
            )

        x0 = np.concatenate(
            [np.log((transition_counts + 1) / len(tags)), np.zeros(len(slots))]
        )
        fitted = minimize(loss_and_gradient, x0)
        return cls(
            slots.astype(np.int32),
            fitted[4:].astype(np.float32),
            fitted[:4].reshape(2, 2),
        )

    def marginals(self, features: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given its full text."""
        if not len(is_text_start):
            return np.zeros(0)
        scores = self._weight_by_slot[_feature_indices(features)].sum(
            axis=0, dtype=float
        )
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        potentials = _potentials(self.transitions, scores, is_text_start)
        unnormalized = _forward(potentials) * _backward(potentials)
        return unnormalized[1] / unnormalized.sum(axis=0)

    @cached_property
    def _weight_by_slot(self) -> np.ndarray:
        table = np.zeros(2**_FEATURE_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def _feature_indices(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - _FEATURE_BITS)).view(np.int64)


def _potentials(
    transitions: np.ndarray, scores: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the potentials ``[i, j, t]`` for a transition from tag ``i`` to ``j`` at word ``t``.

    The first word of each text is treated as following tag 0.
    """
    potentials = np.repeat(np.exp(transitions).reshape(2, 2, 1), len(scores), axis=2)
    potentials[:, 1] *= np.exp(scores)
    potentials[1][:, is_text_start] = potentials[0][:, is_text_start]
    return potentials


def _forward(potentials: np.ndarray) -> np.ndarray:
    """Compute forward messages: each word's tag distribution given the chain up to that word."""
    length = potentials.shape[2]
    even = potentials[..., ::2]
    odd = potentials[..., 1::2]
    messages = np.ones((2, length + 1))
    if length > 1:
        paired = even[..., : length // 2]
        products = paired[:, :1] * odd[0] + paired[:, 1:] * odd[1]
        messages[:, 2::2] = _forward(products / products.sum(axis=(0, 1)))
    even_messages = messages[0, :-1:2] * even[0] + messages[1, :-1:2] * even[1]
    messages[:, 1::2] = even_messages / even_messages.sum(axis=0)
    return messages[:, 1:]


def _backward(potentials: np.ndarray) -> np.ndarray:
    """Compute backward messages: the relative weight of the remaining chain per word and tag."""
    messages = _forward(potentials.transpose(1, 0, 2)[..., ::-1])[:, ::-1]
    return np.column_stack([messages[:, 1:], np.ones(2)])


def _pairwise_marginals(
    potentials: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the probability of each tag transition at each word, and the log partition function."""
    prev_messages = np.where(
        is_text_start, [[1], [0]], np.roll(_forward(potentials), 1, axis=1)
    )
    joint = prev_messages[:, None] * potentials
    log_partition = float(np.log(joint.sum(axis=(0, 1))).sum())
    joint *= _backward(potentials)
    return joint / joint.sum(axis=(0, 1)), log_partition
