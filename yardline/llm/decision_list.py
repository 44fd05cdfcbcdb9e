"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is grown one condition at a time on two thirds of the uncovered rows and pruned on the
other third. Covered rows are then removed, and this repeats until no acceptable rule is found.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame, or build the equivalent Spark expression."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold


Rule = Sequence[Condition]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. A row is flagged only if it matches at least one."""

    rules: Sequence[Rule]

    @classmethod
    def learn(
        cls,
        features: pd.DataFrame,
        labels: np.ndarray,
        min_precision: float = 0.7,
        min_support: int = 3,
        max_conditions: int = 4,
    ) -> DecisionList:
        """Learn rules from boolean ``labels``. Rows must be shuffled and feature values must be finite.

        A rule must cover at least ``min_support`` positive rows and reach ``min_precision`` both overall
        and on the pruning set. No rules are learned unless both classes are present.
        """
        rules = []
        while labels.sum() >= min_support:
            prune_mask = np.where(labels, labels.cumsum(), (~labels).cumsum()) % 3 == 0
            unpruned_rule = _grow(
                features[~prune_mask], labels[~prune_mask], max_conditions
            )
            if not unpruned_rule:
                break
            rule = _prune_rule(unpruned_rule, features[prune_mask], labels[prune_mask])
            covered = _matches_rule(rule, features).to_numpy()
            label_sets = labels[covered], labels[covered & prune_mask]
            if label_sets[0].sum() < min_support or any(
                subset.sum() < min_precision * len(subset) for subset in label_sets
            ):
                break
            rules.append(rule)
            features = features[~covered]
            labels = labels[~covered]
        return cls(rules)

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule, features), " and ".join(map(str, rule))
            )
        return case_expr


def _matches_rule(
    rule: Rule, features: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _grow(features: pd.DataFrame, labels: np.ndarray, max_conditions: int) -> Rule:
    rule = []
    while len(rule) < max_conditions and labels.any() and not labels.all():
        candidates = [
            _find_best_threshold(features[name], labels, above)
            for name in features
            for above in (True, False)
        ]
        gain, _, condition = max(candidates)
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return rule


def _find_best_threshold(
    feature: pd.Series, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition]:
    """Return the information gain, normalized gap (a tiebreaker) and condition of the highest-gain midpoint split."""
    order = np.argsort(
        -feature.to_numpy() if above else feature.to_numpy(), kind="stable"
    )
    values = feature.to_numpy()[order]
    true_positives = labels[order].cumsum()
    split_indices = np.flatnonzero(
        (values[1:] != values[:-1]) & (true_positives[:-1] > 0)
    )
    if not len(split_indices):
        return 0.0, 0.0, Condition(feature.name, above, 0.0)
    gains = true_positives[split_indices] * np.log2(
        true_positives[split_indices] / (split_indices + 1) / labels.mean()
    )
    left, right = values[split_indices[gains.argmax()] :][:2]
    return (
        gains.max(),
        abs(left - right) / values.std(),
        Condition(feature.name, above, float(left + right) / 2),
    )


def _prune_rule(rule: Rule, features: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Return the shortest prefix of ``rule`` with the best score on the held-out pruning set."""

    def score_prefix(length: int) -> int:
        covered_labels = labels[_matches_rule(rule[:length], features).to_numpy()]
        return 2 * covered_labels.sum() - len(covered_labels)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]
