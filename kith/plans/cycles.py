"""Run pairs of local-move cycles on an adjacency layout until a stop condition is met.

With a broadcast layout, each cycle broadcasts all labels and a pair runs as one query plan. A
sliced layout has too many labels for that and sends only deltas: :mod:`kith.plans.sliced_cycles`.
Still larger graphs route each delta only to affected partitions: :mod:`kith.plans.routed_cycles`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.adjacency import Adjacency, SlicedAdjacency, is_small, lay_out
from kith.operators.arc_blocks import Scoring
from kith.operators.edges import to_undirected
from kith.operators.graph import Graph
from kith.operators.move_rule import MoveRule, neighborhoods
from kith.operators.moves import Direction
from kith.plans.routed_cycles import RoutedCycles, needs_routing
from kith.plans.sliced_cycles import SlicedCycles
from kith.plans.stopping import StopCondition
from kith.runtime.scratch import observe_metrics

log = logging.getLogger(__name__)

STATE = ("vid", "community", "s_tot", "modified")


@contextmanager
def lay_out_level(
    graph: Graph,
    pairs: DataFrame,
    value_columns: int = len(STATE),
    movable: Column | None = None,
    partitions: int | None = None,
) -> Iterator[Adjacency]:
    """Yield an adjacency layout of the merged ``pairs``: broadcast for small graphs, else sliced."""
    use_broadcast = is_small(graph, value_columns, partitions)
    neighborhoods_df = neighborhoods(
        pairs, graph.vertices, movable, spread_k=use_broadcast
    )
    with lay_out(
        neighborhoods_df, graph, value_columns, partitions, sliced=not use_broadcast
    ) as adjacency:
        yield adjacency


@contextmanager
def finished_level(
    stop: StopCondition,
    graph: Graph,
    movable: Column | None = None,
    partitions: int | None = None,
    zero_first_totals: bool = False,
    folded: bool = False,
) -> Iterator[tuple[DataFrame, list[dict], DataFrame | None]]:
    """Run a level to completion, choosing the execution strategy by graph size.

    Yields the records and metrics described in :func:`run_cycles_until`, followed by
    :meth:`RoutedCycles.links` if the routed strategy ran on all arcs, or None otherwise. The
    DataFrames are only valid inside the ``with`` block. Set ``folded`` only if the graph already
    has one edge per unordered pair.
    """
    if not needs_routing(graph, partitions):
        pairs = graph.edges if folded else to_undirected(graph.edges)
        with lay_out_level(
            graph, pairs, movable=movable, partitions=partitions
        ) as adjacency:
            yield *run_cycles_until(stop, graph, adjacency, zero_first_totals), None
        return
    part = F.lit(0) if movable is None else F.when(movable, 0).otherwise(1)
    columns = {
        "k": F.expr("weight_in + s_in"),
        "m": graph.m,
        "part": part.cast("bigint"),
    }
    members = graph.vertices.withColumns(columns)
    with closing(
        RoutedCycles(graph, members, [1], partitions, zero_first_totals)
    ) as cycles:
        cycle_metrics: list[dict] = []
        while not (cycle_metrics and _should_stop(stop, cycle_metrics)):
            cycle_metrics += [
                {"moved": cycles.run(direction).total()} for direction in Direction
            ]
        records = cycles.records()
        for metrics, (before, after) in zip(
            cycle_metrics, pairwise(cycles.standings), strict=True
        ):
            metrics.update(after, inner_weight=before["inner_weight"])
        yield records, cycle_metrics, cycles.links() if movable is None else None


def get_members(graph: Graph) -> DataFrame:
    """Return each vertex with its ``community``, weighted degree ``k`` and ``weight_in``."""
    return graph.vertices.selectExpr(
        "vid", "community", "weight_in + s_in AS k", "weight_in"
    )


def build_initial_state(graph: Graph, adjacency: Adjacency) -> DataFrame:
    """Return each vertex with its ``community`` and the community total ``s_tot``."""
    with_totals = adjacency.with_group_totals(
        get_members(graph), "community", s_tot=F.sum("k")
    )
    return with_totals.select("vid", "community", "s_tot")


def run_cycles_until(
    stop: StopCondition,
    graph: Graph,
    adjacency: Adjacency,
    zero_first_totals: bool = False,
) -> tuple[DataFrame, list[dict]]:
    """Run cycles until ``stop`` is met and return the final vertex records and per-cycle metrics.

    The records match the output of :meth:`MoveRule.describe`. Each metrics dict holds the number of
    vertices ``moved``, the ``communities`` and ``squared_totals`` after the cycle, and the
    ``inner_weight`` before it.
    """
    if isinstance(adjacency, SlicedAdjacency):
        return _run_incremental_cycles(stop, graph, adjacency, zero_first_totals)
    rule = MoveRule(graph.m, graph.factors)
    initial_state = build_initial_state(graph, adjacency)
    if zero_first_totals:
        initial_state = initial_state.withColumn("s_tot", F.lit(0).cast("bigint"))
    state, cycle_metrics = _run_full_cycles(stop, rule, adjacency, initial_state)
    return adjacency.step(state, rule.describe), cycle_metrics


def sum_moves_by_pair(cycle_moves: Sequence[int]) -> list[int]:
    """Return the total move count for each pair of cycles."""
    return [sum(pair) for pair in batched(cycle_moves, 2)]


def _should_stop(stop: StopCondition, cycle_metrics: Sequence[dict]) -> bool:
    pair_moves = sum_moves_by_pair([metrics["moved"] for metrics in cycle_metrics])
    log.info("pair %d of cycles moved %d vertices", len(pair_moves), pair_moves[-1])
    return stop.fires(pair_moves)


def _run_full_cycles(
    stop: StopCondition, rule: MoveRule, adjacency: Adjacency, state: DataFrame
) -> tuple[DataFrame, list[dict]]:
    group_totals = {"s_tot": F.sum("k"), "first_member": F.min("vid")}
    k, s_tot = (F.col(name).cast(rule.factors) for name in ("k", "s_tot"))
    metric_exprs = {
        "moved": F.count_if("modified"),
        "communities": F.count_if(F.col("vid") == F.col("first_member")),
        "squared_totals": F.sum(k * s_tot),
        "inner_weight": F.sum("inner_weight"),
    }
    cycle_pair = (
        (Direction.LOWER, adjacency.relay),
        (Direction.HIGHER, adjacency.settle),
    )

    cycle_metrics: list[dict] = []
    while True:
        observations = []
        for direction, finalize_step in cycle_pair:
            moved = adjacency.step(state, rule.move(direction))
            with_totals = adjacency.with_group_totals(
                moved, "community", **group_totals
            )
            observed_df, observation = observe_metrics(with_totals, **metric_exprs)
            state = finalize_step(observed_df.select(*STATE))
            observations.append(observation)
        cycle_metrics += [observation.get for observation in observations]
        if _should_stop(stop, cycle_metrics):
            return state, cycle_metrics


def _run_incremental_cycles(
    stop: StopCondition,
    graph: Graph,
    adjacency: SlicedAdjacency,
    zero_first_totals: bool,
) -> tuple[DataFrame, list[dict]]:
    cycle_metrics: list[dict] = []
    scoring = Scoring(graph.weight, graph.factors)
    with closing(
        SlicedCycles(scoring, adjacency, get_members(graph), zero_first_totals)
    ) as cycles:
        while True:
            cycle_metrics += [cycles.run(direction) for direction in Direction]
            if _should_stop(stop, cycle_metrics):
                return cycles.records(), cycle_metrics
