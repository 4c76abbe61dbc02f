"""Decision lists, learned by sequential covering with reduced-error pruning (after Cohen, 1995).

A rule is grown on two thirds of the examples, one threshold at a time, and pruned on the others.
The examples that it covers are set aside and the next rule is learned from the rest. The list is
readable as text and runs as one ``CASE WHEN`` expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold``, or ``<=`` if not ``above``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](
        self, statistics: Mapping[str, Values]
    ) -> Values:
        """Test arrays while learning, or columns while filtering."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions in order. A row is rejected by the first that holds, and passes if none does."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """The text of the first rule that holds, or null."""
        verdict = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            verdict = verdict.when(_evaluate_rule(rule, statistics), _format_rule(rule))
        return verdict

    def __str__(self) -> str:
        return (
            "".join(f"reject if {_format_rule(rule)}\n" for rule in self.rules)
            + "otherwise keep"
        )


def learn_decision_list(
    examples: Examples, bad: np.ndarray, min_precision: float = 0.7
) -> DecisionList:
    """Cover the ``bad`` examples, which should come in random order.

    Learning ends with the first rule whose Laplace-corrected precision is below ``min_precision``,
    or that is mostly wrong on the examples that it was not grown on.
    """
    rules = []
    while bad.any():
        for_pruning = _stratified_holdout_mask(bad, shift=len(rules))
        rule = _grow_rule(_select(examples, ~for_pruning), bad[~for_pruning])
        rule = _prune_rule(rule, _select(examples, for_pruning), bad[for_pruning])
        if not rule:
            break
        covered = _evaluate_rule(rule, examples)
        if (
            _laplace_precision(bad[covered]) < min_precision
            or _laplace_precision(bad[covered & for_pruning]) < 0.5
        ):
            break
        rules.append(rule)
        examples = _select(examples, ~covered)
        bad = bad[~covered]
    return DecisionList(tuple(rules))


def _evaluate_rule[Values](
    rule: Sequence[Condition], statistics: Mapping[str, Values]
) -> Values:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _format_rule(rule: Sequence[Condition]) -> str:
    return " and ".join(map(str, rule))


def _select(examples: Examples, rows: np.ndarray) -> Examples:
    return {name: values[rows] for name, values in examples.items()}


def _laplace_precision(bad: np.ndarray) -> float:
    return (bad.sum() + 1) / (len(bad) + 2)


def _stratified_holdout_mask(bad: np.ndarray, shift: int) -> np.ndarray:
    return (np.where(bad, np.cumsum(bad), np.cumsum(~bad)) + shift) % 3 == 0


def _grow_rule(examples: Examples, bad: np.ndarray) -> tuple[Condition, ...]:
    """Add the condition with the highest information gain until only bad examples are covered."""
    rule: list[Condition] = []
    while bad.any() and not bad.all():
        splits = [_best_split(name, values, bad) for name, values in examples.items()]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(examples)
        examples, bad = _select(examples, covered), bad[covered]
    return tuple(rule)


def _best_split(
    name: str, values: np.ndarray, bad: np.ndarray
) -> tuple[float, Condition | None]:
    """The best of all thresholds on one statistic, by the gain of Quinlan's FOIL."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, None
    rows_below = np.cumsum(np.bincount(level_of))[:-1]
    bad_below = np.cumsum(np.bincount(level_of, bad))[:-1]
    rows = np.array([rows_below, len(bad) - rows_below])
    hits = np.array([bad_below, bad.sum() - bad_below])
    gains = hits * np.log2(np.maximum(hits, 1) / rows / bad.mean())
    above, cut = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, cut], Condition(
        name, bool(above), _round_between(*levels[cut : cut + 2])
    )


def _round_between(low: float, high: float) -> float:
    """A number with few digits in the middle half of an interval."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 16))
    return next((x for x in rounded if abs(x - middle) < (high - low) / 4), float(low))


def _prune_rule(
    rule: tuple[Condition, ...], examples: Examples, bad: np.ndarray
) -> tuple[Condition, ...]:
    """The shortest beginning of a rule that makes the fewest errors on unseen examples."""
    beginnings = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        beginnings,
        key=lambda part: (_evaluate_rule(part, examples) != bad).sum(),
        default=(),
    )
