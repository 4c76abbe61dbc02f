"""Tests that a large level builds the next level's edges without joining its edges to labels."""

import pytest

from kith.operators.compaction import collapse_edges
from kith.operators.graph import Graph
from kith.plans import detection
from kith.plans.local_moving import optimize_level
from kith.plans.stopping import StopRule
from kith.runtime.settings import DRIVER_VERTICES, overridden
from tests.helpers import assert_rows, make_edges_df, collect_rows
from tests.test_large_graph_cycles import record_calls, graph_with_hubs


@pytest.mark.parametrize("saved", [False, True], ids=["scratch", "folder"])
def test_builds_next_level_edges_from_arcs_without_join(
    spark, monkeypatch, tmp_path, saved
):
    collapse_calls = record_calls(monkeypatch, detection, "collapse_edges")
    settings = detection.DetectionSettings(
        StopRule(max_cycles=2), min_pairs=1, partitions=4
    )
    edges = make_edges_df(spark, graph_with_hubs())
    output_dir = str(tmp_path) if saved else None
    with overridden(spark, {DRIVER_VERTICES: "40"}):
        levels = detection.detect_levels(edges, output_dir, settings)
        first_level = next(levels)
        second_level = next(levels)
    expected = collect_rows(collapse_edges(first_level.edges, first_level.vertices))
    assert any(w <= 0 for _, _, w in expected)
    assert_rows(second_level.edges, expected)
    assert not collapse_calls


def test_collapse_is_empty_without_inter_community_edges(spark):
    graph = Graph.from_edges(make_edges_df(spark, [(1, 2, 1), (3, 4, 1), (5, 5, 1)]))
    with overridden(spark, {DRIVER_VERTICES: "1"}):
        result = optimize_level(
            graph, StopRule(max_cycles=2), partitions=3, collapse=True
        )
    assert_rows(result.collapsed, [])
