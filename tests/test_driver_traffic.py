"""Tests for driver traffic on levels with many vertices but few edges."""

from kith.operators.adjacency import BroadcastAdjacency
from kith.operators.arc_blocks import Patch
from kith.plans.detection import detect_communities
from kith.runtime.settings import DRIVER_VERTICES, overridden
from tests.brute_force import compute_levels
from tests.helpers import assert_rows, make_edges_df
from tests.test_large_graph_cycles import record_calls, graph_with_hubs


def test_levels_above_vertex_limit_do_not_broadcast_labels_or_collect_moves(
    spark, monkeypatch
):
    edges = [*graph_with_hubs(), (100, 101, 1), (102, 102, 2)]
    broadcast_calls = record_calls(monkeypatch, BroadcastAdjacency, "step")
    patch_calls = record_calls(monkeypatch, Patch, "after")
    with overridden(spark, {DRIVER_VERTICES: "1"}):
        levels = detect_communities(make_edges_df(spark, edges)).levels
    assert len(levels) > 1 and not broadcast_calls and not patch_calls
    for level, reference in zip(levels, compute_levels(edges), strict=True):
        assert (level.stats.q, level.stats.q_full) == (
            reference.q(),
            reference.q_full(),
        )
        assert_rows(level.vertices, reference.records())
