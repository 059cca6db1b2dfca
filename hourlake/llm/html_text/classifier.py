"""Score how likely each block is to be content, independently of its neighbours."""

import math
from dataclasses import dataclass

import numpy as np

from hourlake.llm.html_text.blocks import Block
from hourlake.llm.html_text.markup import HEADINGS, Zone
from hourlake.llm.support.minimize import minimize

# Default feature weights. Training starts from these and is regularized toward them.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_words": 1.0,
    "link_share": -5.0,
    "ends_sentence": 1.0,
    "is_paragraph": 2.0,
    "is_heading": 2.0,
}
# Log-odds added per markup zone. Unmarked blocks are penalized only if the page marks its content.
_ZONE_LOG_ODDS = {
    Zone.CONTENT: 7.0,
    Zone.UNMARKED: -4.0,
    Zone.FRAME: -9.0,
    Zone.BOILERPLATE: -9.0,
}
# Clip the feature score so that learned weights cannot override the markup, whatever the corpus.
_MAX_FEATURE_LOG_ODDS = 3.0
_REGULARIZATION_STRENGTH = 0.001


def extract_block_features(block: Block) -> list[float]:
    """Return the feature vector in ``PRIOR_WEIGHTS`` order. No feature encodes the block's zone."""
    return [
        1.0,
        math.log(block.text.count(" ") + 1),
        block.link_share,
        float(block.text[-1] in ".!?。"),
        float(block.tag in ("p", "blockquote", "pre")),
        float(block.tag in HEADINGS),
    ]


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over block features, plus a log-odds offset from the page's markup."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(cls, features: np.ndarray, is_content: np.ndarray) -> "BlockClassifier":
        """Fit on labelled ``extract_block_features`` rows. Empty input gives the prior weights."""
        prior = np.array(cls().weights)
        num_samples = max(len(features), 1)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ weights
            delta = weights - prior
            softplus = np.logaddexp(0, log_odds)
            loss = (softplus - is_content * log_odds).sum() / num_samples
            gradient = (
                (np.exp(log_odds - softplus) - is_content) @ features / num_samples
            )
            return (
                loss + _REGULARIZATION_STRENGTH / 2 * delta @ delta,
                gradient + _REGULARIZATION_STRENGTH * delta,
            )

        return cls(tuple(minimize(loss_and_gradient, prior).tolist()))

    def log_odds(self, blocks: list[Block]) -> np.ndarray:
        """Return the log-odds that each block of a single page is content."""
        feature_scores = (
            np.array([extract_block_features(block) for block in blocks]) @ self.weights
        )
        zone_log_odds = dict(_ZONE_LOG_ODDS)
        if not marks_content(blocks):
            zone_log_odds[Zone.UNMARKED] = 0.0
        markup_scores = np.array([zone_log_odds[block.zone] for block in blocks])
        # Articles can contain unmarked link lists, so discount the content bonus by link density.
        markup_scores -= np.maximum(markup_scores, 0) * [
            block.link_share for block in blocks
        ]
        return (
            feature_scores.clip(-_MAX_FEATURE_LOG_ODDS, _MAX_FEATURE_LOG_ODDS)
            + markup_scores
        )


def marks_content(blocks: list[Block]) -> bool:
    """Return whether the page's markup identifies any block as content."""
    return any(block.zone is Zone.CONTENT for block in blocks)
