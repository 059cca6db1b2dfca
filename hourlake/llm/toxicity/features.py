"""Hashed features for the tagger: each word, its prefixes, its suffix and its neighbours."""

import numpy as np

from hourlake.llm.support.hashing import mix64
from hourlake.llm.toxicity.words import TokenizedTexts

_STEM_LENGTHS = (4, 5, 6)
_SUFFIX_LENGTH = 4


def lexical_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each word and its stems (fixed-length prefixes), which match inflections and compounds."""
    return [words.hashes(), *(words.hashes(first=length) for length in _STEM_LENGTHS)]


def context_features(hashes: np.ndarray, is_text_start: np.ndarray) -> list[np.ndarray]:
    """Hash each word's previous and next word, using a sentinel at text boundaries."""
    prev_hashes = np.where(is_text_start, 0, np.roll(hashes, 1))
    next_hashes = np.roll(np.where(is_text_start, 0, hashes), -1)
    return [mix64(prev_hashes, seed=1), mix64(next_hashes, seed=2)]


def word_features(words: TokenizedTexts) -> np.ndarray:
    """Build the feature matrix, with one row per feature type and one column per word."""
    lexical = lexical_features(words)
    suffixes = words.hashes(last=_SUFFIX_LENGTH)
    return np.stack(
        [*lexical, suffixes, *context_features(lexical[0], words.opens_text)]
    )
