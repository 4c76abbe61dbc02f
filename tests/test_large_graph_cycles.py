"""The plan for graphs whose arcs exceed one task gives the same results with less data transfer."""

import random

import pytest

from kith.operators.adjacency import BroadcastAdjacency, SlicedAdjacency
from kith.operators.block_moves import BlockMoves
from kith.operators.graph import Graph
from kith.plans.local_moving import optimize_level
from kith.plans.stopping import StopRule
from kith.runtime.settings import PARTITION_ROWS, overridden
from tests.brute_force import Level
from tests.helpers import assert_rows, make_edges_df, collect_rows


def graph_with_hubs(scale=1):
    rng = random.Random(5)
    edges = [
        (rng.randrange(-30, 30), rng.randrange(30), rng.randint(-2, 4))
        for _ in range(150)
    ]
    edges += [(hub, n, w) for hub, w in ((0, 1), (7, -1)) for n in range(-30, 30)]
    return [(a, b, w * scale) for a, b, w in edges]


def record_calls(monkeypatch, target, method_name):
    calls = []
    original_method = getattr(target, method_name)
    monkeypatch.setattr(
        target, method_name, lambda *args: calls.append(1) or original_method(*args)
    )
    return calls


def force_large_graph_plan(spark):
    return overridden(spark, {PARTITION_ROWS: "300"})


@pytest.mark.parametrize("scale", [1, 10**15], ids=["64 bits", "wider"])
def test_level_joins_labels_to_arcs_once_when_moves_fit_in_patch(
    spark, monkeypatch, scale
):
    edges = graph_with_hubs(scale)
    shuffle_calls = record_calls(monkeypatch, SlicedAdjacency, "_seen")
    broadcast_calls = record_calls(monkeypatch, BroadcastAdjacency, "step")
    hub_move_calls = record_calls(monkeypatch, BlockMoves, "hub_moves")
    with force_large_graph_plan(spark):
        result = optimize_level(Graph.from_edges(make_edges_df(spark, edges)))
    expected = Level(edges).run()
    assert_rows(result.vertices, expected.records())
    assert result.q == expected.q()
    trace = [(c.moved, c.communities, float(c.q_full)) for c in result.cycles]
    assert trace == [pytest.approx(stats) for stats in expected.trace]
    assert (len(shuffle_calls), len(broadcast_calls)) == (1, 0)
    assert hub_move_calls


def test_large_graph_plan_handles_zero_first_totals_and_internal_weights(spark):
    labels = spark.range(-5, 35).selectExpr(
        "id AS vid", "id % 9 AS community", "id % 4 weight_in"
    )
    graph = Graph.from_edges(make_edges_df(spark, graph_with_hubs()), labels)
    expected = optimize_level(graph, StopRule(max_cycles=2), zero_first_totals=True)
    with force_large_graph_plan(spark):
        result = optimize_level(graph, StopRule(max_cycles=2), zero_first_totals=True)
    assert_rows(result.vertices, collect_rows(expected.vertices))
    assert (result.q, result.cycles) == (expected.q, expected.cycles)
