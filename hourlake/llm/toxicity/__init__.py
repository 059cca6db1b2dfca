"""Toxicity detection with a conditional random field that tags toxic words and scores documents."""

from hourlake.llm.toxicity.span_labels import infer_spans
from hourlake.llm.toxicity.tagging import (
    THRESHOLD,
    Scorer,
    fit_tagger,
    learn_toxicity,
    remove_toxic_documents,
    toxicity,
)

__all__ = [
    "THRESHOLD",
    "Scorer",
    "fit_tagger",
    "infer_spans",
    "learn_toxicity",
    "remove_toxic_documents",
    "toxicity",
]
