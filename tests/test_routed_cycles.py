"""Graphs with many partitions get the same moves without shuffling arcs or broadcasting a patch."""

import pytest
from pyspark.sql import functions as F

from kith.operators.adjacency import SlicedAdjacency
from kith.operators.arc_blocks import Patch
from kith.operators.graph import Graph
from kith.plans import routed_cycles
from kith.plans.local_moving import optimize_subset, optimize_level
from kith.plans.stopping import StopRule
from kith.runtime.settings import PARTITION_ROWS, overridden
from tests.brute_force import Level
from tests.helpers import assert_rows, make_edges_df, collect_rows
from tests.test_large_graph_cycles import record_calls, graph_with_hubs


def force_routed_plan(spark):
    return overridden(spark, {PARTITION_ROWS: "100"})


@pytest.mark.parametrize("scale", [1, 10**15], ids=["64 bits", "wider"])
def test_routed_plan_does_not_join_labels_to_arcs_or_collect_moves(
    spark, monkeypatch, scale
):
    edges = graph_with_hubs(scale)
    join_calls = record_calls(monkeypatch, SlicedAdjacency, "_seen")
    patch_calls = record_calls(monkeypatch, Patch, "after")
    with force_routed_plan(spark):
        result = optimize_level(Graph.from_edges(make_edges_df(spark, edges)))
    expected = Level(edges).run()
    assert_rows(result.vertices, expected.records())
    assert result.q == expected.q()
    trace = [(c.moved, c.communities, float(c.q_full)) for c in result.cycles]
    assert trace == [pytest.approx(stats) for stats in expected.trace]
    assert (len(join_calls), len(patch_calls)) == (0, 0)


def test_routed_plan_handles_initial_labels_zero_first_totals_and_fixed_vertices(spark):
    labels = spark.range(-5, 35).selectExpr(
        "id vid", "id % 9 * 50 community", "id % 4 weight_in"
    )
    graph = Graph.from_edges(make_edges_df(spark, graph_with_hubs()), labels)
    stop_rule = StopRule(max_cycles=2)
    movable = F.expr("if(vid % 3 = 0, true, NULL)")
    expected = optimize_level(graph, stop_rule, zero_first_totals=True)
    expected_subset_rows = collect_rows(optimize_subset(graph, movable, stop_rule))
    with force_routed_plan(spark):
        result = optimize_level(graph, stop_rule, zero_first_totals=True)
        assert_rows(optimize_subset(graph, movable, stop_rule), expected_subset_rows)
    assert_rows(result.vertices, collect_rows(expected.vertices))
    assert result.vertices.dtypes == expected.vertices.dtypes
    assert (result.q, result.cycles) == (expected.q, expected.cycles)


def test_lost_partitions_are_recomputed_before_and_after_checkpoint(spark, monkeypatch):
    class CacheEvictingStopRule(StopRule):
        def fires(self, pair_moves):
            jsc = spark.sparkContext._jsc
            for rdd_id in jsc.getPersistentRDDs():
                jsc.env().blockManager().master().removeRdd(rdd_id, True)
            return super().fires(pair_moves)

    monkeypatch.setattr(routed_cycles, "_CYCLES_PER_CHECKPOINT", 3)
    graph = Graph.from_edges(make_edges_df(spark, graph_with_hubs()))
    expected = optimize_level(graph, StopRule(max_cycles=4))
    with force_routed_plan(spark):
        result = optimize_level(graph, CacheEvictingStopRule(max_cycles=4))
    assert_rows(result.vertices, collect_rows(expected.vertices))
    assert result.cycles == expected.cycles
