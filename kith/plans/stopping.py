"""When a level ends.

Simultaneous moves need not converge: on loosely structured graphs some vertices oscillate for ever.
A level therefore also ends when the number of moves stops falling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol, TypeVar

from pyspark.sql import Column

Count = TypeVar("Count", int, Column)


class StopCondition(Protocol):
    """Anything that can end a level."""

    def fires(self, pair_moves: Sequence[int]) -> bool:
        """Say whether the level is over, given the moves of each pair of cycles so far."""


@dataclass(frozen=True)
class StopRule:
    """Stop after a pair of cycles without moves, or after more than ``advance`` stalled pairs.

    A pair stalls unless its moves fall by more than ``min_advance``. The first pair is compared
    with zero. Both tests work on plain numbers and on columns alike.
    """

    min_advance: int = 1
    advance: int = 1
    max_cycles: int = 100_000

    def stalled(self, moves_before: Count, moves: Count) -> bool | Column:
        """Say whether a pair made too little progress."""
        return moves >= moves_before - self.min_advance

    def exhausted(self, moves: Count, stalls: Count, pairs: int) -> bool | Column:
        """Say whether a pair that brought the stall count to ``stalls`` is the last."""
        return (moves == 0) | (stalls > self.advance) | (2 * pairs >= self.max_cycles)

    def last_pair(self, pair_moves: Sequence[int]) -> int | None:
        """The pair, counted from 1, after which this rule stops; None if it has not yet."""
        stalls = 0
        for pairs, (moves_before, moves) in enumerate(
            pairwise([0, *pair_moves]), start=1
        ):
            stalls += self.stalled(moves_before, moves)
            if self.exhausted(moves, stalls, pairs):
                return pairs
        return None

    def fires(self, pair_moves: Sequence[int]) -> bool:
        return self.last_pair(pair_moves) is not None


@dataclass(frozen=True)
class AllOf:
    """Stop once each of several rules has stopped."""

    rules: Sequence[StopRule]

    def fires(self, pair_moves: Sequence[int]) -> bool:
        return all(rule.fires(pair_moves) for rule in self.rules)
