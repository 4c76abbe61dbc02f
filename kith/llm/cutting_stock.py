"""Cutting stock solver for sequence packing, using column generation (Gilmore and Gomory, 1961).

The linear program minimizes the number of sequences. It has one row per length and one column per
*pattern*, a multiset of lengths that fits in a sequence. There are too many patterns to enumerate,
so improving ones are found by solving a knapsack problem over the dual prices. Runtime depends only
on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-9
_COLUMNS_PER_PRICING = 48


@dataclass(frozen=True)
class CuttingPlan:
    """The sequence count per pattern, and a lower bound on the sequence count of any plan."""

    patterns: dict[tuple[int, ...], int]
    lower_bound: float


def plan_cuts(
    histogram: Mapping[int, int],
    capacity: int,
    gap: float = 1e-6,
    max_iterations: int = 200,
) -> CuttingPlan:
    """Cover a length histogram exactly, using patterns whose total length is at most ``capacity``.

    Stops within a relative ``gap`` of the lower bound, or after ``max_iterations`` pricing rounds;
    stopping early only adds padding. The solution is rounded down and the rest is packed greedily.
    """
    if not histogram:
        return CuttingPlan({}, 0.0)
    lengths = np.array(sorted(histogram))
    if not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    demand = np.array([histogram[length] for length in lengths.tolist()], np.int64)

    problem = _MasterProblem(lengths, demand, capacity)
    lower_bound = float(lengths @ demand) / capacity
    for _ in range(max_iterations):
        best_value, columns = _solve_pricing(lengths, problem.prices, capacity)
        # Prices divided by the best pattern's value are dual feasible (Farley, 1990).
        lower_bound = max(lower_bound, problem.sequences / max(best_value, 1.0))
        if problem.sequences <= max(lower_bound * (1 + gap), lower_bound + 1):
            break
        for column in columns:
            problem.enter(column)

    patterns: Counter[tuple[int, ...]] = Counter()
    for column, count in _round_solution(problem, lengths, demand, capacity):
        patterns[tuple(np.repeat(lengths, column)[::-1].tolist())] += count
    return CuttingPlan(dict(sorted((+patterns).items(), reverse=True)), lower_bound)


class _MasterProblem:
    """A basic feasible solution with one pattern per row, updated by the revised simplex method."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        """Start with one item per sequence, then improve greedily, longest items first."""
        self.columns = np.eye(len(demand), dtype=np.int64)
        # Perturb the demands slightly to break ties and avoid degenerate pivots.
        self.uses = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))
        is_singleton = np.ones(len(demand), bool)
        while is_singleton.any():
            column = _build_greedy_pattern(
                lengths, is_singleton * (np.floor(self.uses) + 1), capacity
            )
            leaving = self.enter(column)
            is_singleton[column.argmax() if leaving is None else leaving] = False

    @property
    def sequences(self) -> float:
        """The objective value: the total number of sequences, possibly fractional."""
        return float(self.uses.sum())

    def enter(self, column: np.ndarray) -> int | None:
        """Pivot in a pattern with negative reduced cost and return the leaving row, else None."""
        nonzero = np.flatnonzero(column)
        gain = self.prices[nonzero] @ column[nonzero] - 1
        if gain <= 1e-7:
            return None
        direction = self._inverse[:, nonzero] @ column[nonzero]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving = candidate_rows[
            np.argmin(self.uses[candidate_rows] / direction[candidate_rows])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self._inverse[leaving], self.uses[leaving], self.columns[leaving] = (
            pivot_row,
            step,
            column,
        )
        self.prices = self.prices - gain * pivot_row
        return leaving


def _solve_pricing(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, list[np.ndarray]]:
    """Solve the unbounded knapsack problem; return the optimal value and several top patterns."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for remaining in range(lengths[0], capacity + 1):
        num_feasible = lengths.searchsorted(remaining, side="right")
        candidate_values = (
            prices[:num_feasible] + best_value[remaining - lengths[:num_feasible]]
        )
        item = candidate_values.argmax()
        if candidate_values[item] > 0:
            best_value[remaining], last_item[remaining] = candidate_values[item], item

    columns = []
    for item in np.argsort(-(prices + best_value[capacity - lengths]))[
        :_COLUMNS_PER_PRICING
    ]:
        column = np.zeros(len(lengths), np.int64)
        remaining = capacity
        while item >= 0:
            column[item] += 1
            remaining -= lengths[item]
            item = last_item[remaining]
        columns.append(column)
    return float(best_value[capacity]), columns


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by taking as many available items as fit, in descending order of length."""
    column = np.zeros(len(lengths), np.int64)
    remaining = capacity
    end = len(lengths)
    while len(candidates := np.flatnonzero(available[:end] > 0)):
        item = candidates[-1]
        column[item] = min(remaining // lengths[item], available[item])
        remaining -= column[item] * lengths[item]
        end = min(item, lengths.searchsorted(remaining, side="right"))
    return column


def _round_solution(
    problem: _MasterProblem, lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns with integer counts that meet demand exactly, despite floating-point error."""
    unmet_demand = demand.copy()

    def allocate(column: np.ndarray, max_count: float) -> tuple[np.ndarray, int]:
        nonzero = np.flatnonzero(column)
        count = int(min(max_count, (unmet_demand[nonzero] // column[nonzero]).min()))
        unmet_demand[nonzero] -= count * column[nonzero]
        return column, count

    for column, count in zip(problem.columns, problem.uses, strict=True):
        yield allocate(column, count)
    for row in np.argsort(-(problem.uses % 1), kind="stable"):
        if problem.uses[row] % 1 >= 0.5:
            yield allocate(problem.columns[row], 1)
    while unmet_demand.any():
        yield allocate(_build_greedy_pattern(lengths, unmet_demand, capacity), np.inf)
