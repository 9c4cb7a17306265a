"""Learn an ordered list of threshold rules by sequential covering (Fuernkranz and Widmer 1994; Cohen 1995).

Each rule is grown greedily on two thirds of the examples, one threshold at a time, and pruned on the remaining
third. The examples it covers are then removed and the next rule is learned on the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on an array or column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row, with its precision on the examples it covered."""

    conditions: tuple[Condition, ...]
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule rejects a row; if none matches, the verdict is true."""

    rules: tuple[Rule, ...] = ()

    def _first_match(
        self,
        features: Mapping[str, Column],
        outcomes: Sequence[object],
        default: Column,
    ) -> Column:
        case_expr = None
        for rule, outcome in zip(self.rules, outcomes, strict=True):
            is_match = reduce(
                and_,
                (
                    condition.holds(features[condition.feature])
                    for condition in rule.conditions
                ),
            )
            case_expr = (
                F.when(is_match, outcome)
                if case_expr is None
                else case_expr.when(is_match, outcome)
            )
        return default if case_expr is None else case_expr.otherwise(default)

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Compile the rules into a single CASE WHEN expression over the feature columns."""
        return self._first_match(features, [False] * len(self.rules), F.lit(True))

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the description of the first matching rule, or null if none matches."""
        return self._first_match(
            features, [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )


def _filter_covered_rows(
    conditions: Sequence[Condition], features: Features, rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.holds(features[condition.feature][rows])]
    return rows


def _find_best_condition(
    features: Features, is_target: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Find the condition with the highest FOIL gain, breaking ties by the widest relative gap in feature values."""
    best, best_score = None, (0.0, np.inf)
    total = len(rows)
    total_hits = is_target[rows].sum()
    for name, column in features.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        values = column[order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        low = values[splits]
        high = values[splits + 1]
        hits_below = np.cumsum(is_target[order])[splits]
        gap = (high - low) / (np.abs(high) + np.abs(low))
        for above, hits, size in (
            (False, hits_below, splits + 1),
            (True, total_hits - hits_below, total - splits - 1),
        ):
            gain = (
                hits * np.log2(np.maximum(hits, 1) / size * total / total_hits)
            ).round(9)
            split = np.lexsort((gap, gain))[-1]
            if (gain[split], gap[split]) > best_score:
                best = Condition(name, above, float(low[split] + high[split]) / 2)
                best_score = (gain[split], gap[split])
    return best


def _grow_rule(
    features: Features, is_target: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    conditions = []
    while (
        is_target[rows].any()
        and not is_target[rows].all()
        and (condition := _find_best_condition(features, is_target, rows))
    ):
        conditions.append(condition)
        rows = _filter_covered_rows([condition], features, rows)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_target: np.ndarray,
    rows: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of a rule that minimizes errors on the held-out rows."""

    def score_prefix(prefix: list[Condition]) -> int:
        covered = _filter_covered_rows(prefix, features, rows)
        return 2 * is_target[covered].sum() - len(covered)

    return max(
        (conditions[:size] for size in range(1, len(conditions) + 1)),
        key=score_prefix,
        default=[],
    )


def _drop_redundant_conditions(
    conditions: Sequence[Condition],
) -> tuple[Condition, ...]:
    """Drop conditions superseded by a later one with the same feature and direction."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules that predict false labels. Examples must be in random order and have finite numeric features.

    Learning stops at the first rule that covers fewer than ``min_support`` false examples, or whose precision is
    below ``min_precision``, either overall or on the held-out set. Returns an empty decision list if there are no
    examples or only one class.
    """
    is_target = ~labels
    rows = np.arange(len(labels))
    rules = []
    while is_target[rows].any():
        by_label = rows[np.argsort(labels[rows], kind="stable")]
        is_held_out = np.arange(len(rows)) % 3 == 2
        train = by_label[~is_held_out]
        held_out = by_label[is_held_out]
        conditions = _prune_rule(
            _grow_rule(features, is_target, train), features, is_target, held_out
        )
        covered, covered_held_out = _filter_covered_rows(
            conditions, features, rows
        ), _filter_covered_rows(conditions, features, held_out)
        is_precise = all(
            is_target[subset].sum() >= min_precision * len(subset)
            for subset in (covered, covered_held_out)
        )
        if not (conditions and is_precise and is_target[covered].sum() >= min_support):
            break
        rules.append(
            Rule(
                _drop_redundant_conditions(conditions), float(is_target[covered].mean())
            )
        )
        rows = np.setdiff1d(rows, covered)
    return DecisionList(tuple(rules))
