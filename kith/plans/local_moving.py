"""Single-level modularity optimisation: run pairs of move cycles until a stop condition is met."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.adjacency import SlicedAdjacency
from kith.operators.arc_blocks import Scoring
from kith.operators.edges import neighbor_pairs, to_undirected
from kith.operators.graph import RECORD_COLUMNS, Graph
from kith.operators.modularity import numerator_sums
from kith.operators.move_rule import MoveRule
from kith.operators.moves import Direction
from kith.plans.cycles import (
    STATE,
    sum_moves_by_pair,
    finished_level,
    lay_out_level,
    get_members,
    build_initial_state,
)
from kith.plans.sliced_cycles import SlicedCycles
from kith.plans.stopping import StopCondition, StopRule
from kith.runtime.scratch import materialize, observe_metrics
from kith.runtime.settings import limit_task_size


@dataclass(frozen=True)
class CycleStats:
    """A cycle's move count, and the resulting community count and unclamped modularity."""

    moved: int
    communities: int
    q_full: Fraction


@dataclass(frozen=True)
class LevelOutcome:
    """A level's final vertex records, their clamped modularity, and per-cycle statistics.

    ``collapsed`` optionally holds the inter-community edges; see :func:`optimize_level`.
    """

    vertices: DataFrame
    q: Fraction
    cycles: Sequence[CycleStats]
    collapsed: DataFrame | None = None

    @property
    def pair_moves(self) -> list[int]:
        """The total move count for each pair of cycles."""
        return sum_moves_by_pair([cycle.moved for cycle in self.cycles])


def optimize_level(
    graph: Graph,
    stop: StopCondition = StopRule(),
    *,
    path: str | None = None,
    partitions: int | None = None,
    zero_first_totals: bool = False,
    folded: bool = False,
    collapse: bool = False,
    collapsed_path: str | None = None,
) -> LevelOutcome:
    """Optimise a graph's community assignment by moving vertices until ``stop`` is met.

    The vertex records are written to ``path`` (scratch space by default). ``partitions`` overrides
    the partition count derived from the graph size. With ``zero_first_totals``, the first cycle
    treats every community total as 0, so its moves depend only on edge weight. Set ``folded`` to
    skip a shuffle if the graph already has one edge per unordered pair. With ``collapse``, large
    graphs also write their inter-community edges to ``collapsed_path`` (scratch space by default),
    which avoids two joins over the full edge table later.
    """
    graph.require_positive_weight()
    level_context = finished_level(
        stop, graph, None, partitions, zero_first_totals, folded
    )
    with level_context as (records, cycle_metrics, links):
        observed_df, observation = observe_metrics(
            records, inner_weight=F.sum("inner_weight"), q=numerator_sums(graph)["q"]
        )
        vertices = materialize(observed_df.select(*RECORD_COLUMNS), path)
        collapsed = None
        if collapse and links is not None:
            with limit_task_size(links.sparkSession, graph.arc_count // 2):
                collapsed = materialize(neighbor_pairs(links), collapsed_path)

    m, final_metrics = graph.weight, observation.get
    # The intra-community weight after a cycle is only measured by the next pass.
    cycles = [
        CycleStats(
            metrics["moved"],
            metrics["communities"],
            Fraction(
                m * next_metrics["inner_weight"] - int(metrics["squared_totals"]), m * m
            ),
        )
        for metrics, next_metrics in zip(
            cycle_metrics, [*cycle_metrics[1:], final_metrics], strict=True
        )
    ]
    return LevelOutcome(
        vertices, Fraction(int(final_metrics["q"]), m * m), cycles, collapsed
    )


def optimize_subset(
    graph: Graph, movable: Column, stop: StopCondition = StopRule()
) -> DataFrame:
    """Run a level that moves only ``movable`` vertices; return ``vid, community`` for all vertices.

    The arcs of the other vertices are excluded, so the cost of a cycle scales with the subset.
    """
    graph.require_positive_weight()
    with finished_level(stop, graph, movable) as (records, *_):
        return materialize(records.select("vid", "community"))


def run_cycle_pair(graph: Graph) -> DataFrame:
    """Run one cycle towards lower labels and one towards higher labels, reusing a single layout.

    Returns each ``vid`` with its label after the first cycle (``after_low``), its final
    ``community`` and ``s_tot``, and its number of ``moves``.
    """
    graph.require_positive_weight()
    first_cycle_columns = {
        "after_low": F.col("community"),
        "lowered": F.col("modified"),
    }
    rules = [
        MoveRule(graph.m, graph.factors, passthrough)
        for passthrough in ((), list(first_cycle_columns))
    ]
    with lay_out_level(graph, to_undirected(graph.edges), len(STATE) + 1) as adjacency:
        if isinstance(adjacency, SlicedAdjacency):
            return _run_sliced_pair(graph, adjacency)

        def run_cycle(
            state: DataFrame, rule: MoveRule, direction: Direction
        ) -> DataFrame:
            moved = adjacency.step(state, rule.move(direction)).drop("inner_weight")
            return adjacency.with_group_totals(
                moved, "community", s_tot=F.sum("k")
            ).drop("k")

        after_lower = run_cycle(
            build_initial_state(graph, adjacency), rules[0], Direction.LOWER
        )
        after_lower = adjacency.relay(after_lower.withColumns(first_cycle_columns))
        after_higher = run_cycle(after_lower, rules[1], Direction.HIGHER)
        moves_expr = "int(lowered) + int(modified) AS moves"
        return materialize(
            after_higher.selectExpr(
                "vid", "after_low", "community", "s_tot", moves_expr
            )
        )


def _run_sliced_pair(graph: Graph, adjacency: SlicedAdjacency) -> DataFrame:
    scoring = Scoring(graph.weight, graph.factors)
    with closing(SlicedCycles(scoring, adjacency, get_members(graph))) as cycles:
        for direction in Direction:
            cycles.run(direction)
        initial_labels = graph.vertices.selectExpr("vid", "community AS start")
        return materialize(
            cycles.state()
            .join(initial_labels, "vid")
            .join(cycles.moves().select("vid", "origin"), "vid", "left")
            .withColumn("after_low", F.coalesce("origin", "community"))
            .withColumn(
                "moves", F.expr("int(after_low != start) + int(community != after_low)")
            )
            .select("vid", "after_low", "community", "s_tot", "moves")
        )
