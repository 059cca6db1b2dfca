"""Ordered threshold rules, learned by sequential covering and compiled to one Spark expression.

The learner follows Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994): grow a
conjunction on two thirds of the examples, prune it on the rest, remove the covered examples, repeat.
A candidate rule is grown from each feature and the most precise one is selected, because starting
from the best split tends to conflate several causes under a feature that merely correlates with them.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on ``features``, given as Spark columns or arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label it predicts for matching rows."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Mapping):
        """Evaluate the conjunction on Spark columns or arrays."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that applies the first matching rule, falling back to ``default``."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a ``CASE WHEN ... THEN ... ELSE ... END`` expression."""
        return self._cases(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        return self._cases(
            features, list(map(str, self.rules)), F.lit(None).cast("string")
        )

    def _cases(
        self, features: Mapping[str, Column], values: Sequence, default: Column
    ) -> Column:
        if not self.rules:
            return default
        first, *rest = zip(
            (rule.covers(features) for rule in self.rules), values, strict=True
        )
        cases = reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))
        return cases.otherwise(default)

    def __str__(self) -> str:
        cases = [f"if {rule}: {rule.verdict}" for rule in self.rules]
        return "\n".join([*cases, f"otherwise: {self.default}"])


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    max_conditions: int = 4,
    min_share: float = 0.001,
) -> DecisionList:
    """Learn rules for the minority class, with the majority class (true on a tie) as the default.

    A rule needs precision above 0.5, no more false than true positives on the pruning set, and at
    least ``max(2, min_share * len(labels))`` true positives. Training stops when no rule qualifies.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, uncovered = labels != default, np.ones(len(labels), bool)
    prune_mask = np.arange(len(labels)) % 3 == 2

    def estimate_precision(rule: Rule) -> float:
        """Return the Laplace-smoothed precision, which is 0.5 if no examples match."""
        is_correct = is_target[rule.covers(examples) & uncovered]
        return (is_correct.sum() + 1) / (len(is_correct) + 2)

    def score_on_prune_set(rule: Rule) -> int:
        is_correct = is_target[rule.covers(examples) & uncovered & prune_mask]
        return is_correct.sum() - (~is_correct).sum()

    def prune_rule(conditions: tuple[Condition, ...]) -> Rule:
        """Drop conditions one at a time while the score on the pruning set does not decrease."""
        rule = Rule(conditions, not default)
        subsets = combinations(conditions, len(conditions) - 1)
        best = max(
            [*(Rule(subset, not default) for subset in subsets if subset), rule],
            key=score_on_prune_set,
        )
        return rule if best is rule else prune_rule(best.conditions)

    def is_acceptable(rule: Rule) -> bool:
        true_positives = is_target[rule.covers(examples) & uncovered].sum()
        is_precise = estimate_precision(rule) > 0.5 and score_on_prune_set(rule) >= 0
        return is_precise and true_positives >= max(2, min_share * len(labels))

    def find_candidate_rules() -> list[Rule]:
        grow_mask = uncovered & ~prune_mask
        seeds = (
            condition
            for _, condition in _generate_splits(examples, is_target, grow_mask)
        )
        grown = (
            _grow_rule(seed, examples, is_target, grow_mask, max_conditions)
            for seed in seeds
        )
        return list(filter(is_acceptable, map(prune_rule, grown)))

    rules: list[Rule] = []
    while candidates := find_candidate_rules():
        rules.append(
            max(
                candidates,
                key=lambda rule: (estimate_precision(rule), -len(rule.conditions)),
            )
        )
        uncovered &= ~rules[-1].covers(examples)
    return DecisionList(tuple(rules), default)


def _grow_rule(
    seed: Condition,
    examples: Examples,
    is_target: np.ndarray,
    mask: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until none has gain or the limit is reached."""
    conditions = [seed]
    while len(conditions) < max_conditions:
        mask = mask & conditions[-1].holds(examples)
        if not (splits := list(_generate_splits(examples, is_target, mask))):
            break
        conditions.append(max(splits, key=lambda split: split[0])[1])
    return tuple(conditions)


def _generate_splits(
    examples: Examples, is_target: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield the best ``(gain, condition)`` per feature and direction, if the gain is positive."""
    if 0 < is_target[mask].sum() < mask.sum():
        for (feature, values), above in product(examples.items(), (True, False)):
            gain, condition = _find_best_split(
                feature, above, values[mask], is_target[mask]
            )
            if gain > 0:
                yield gain, condition


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition]:
    """Find the threshold with the highest FOIL gain among the midpoints of adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_target[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        np.diff(values) != 0, true_positives * np.log2(precision / is_target.mean()), 0
    )
    idx = int(gains.argmax())
    return float(gains[idx]), Condition(
        feature, above, float(values[idx : idx + 2].mean())
    )
