"""Quality filtering with an interpretable decision list learned from text statistics."""

from hourlake.llm.quality.decision_list import DecisionList
from hourlake.llm.quality.rules import judge_quality, learn_quality_rules

__all__ = ["DecisionList", "judge_quality", "learn_quality_rules"]
