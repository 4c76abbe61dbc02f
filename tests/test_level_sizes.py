"""Task sizes stay bounded in every step between two large levels as the graph grows."""

from kith.operators.graph import Graph
from kith.plans import local_moving
from kith.plans.detection import DetectionSettings, detect_levels
from kith.plans.stopping import StopRule
from kith.runtime.settings import overridden
from tests.helpers import make_edges_df
from tests.test_end_sums import override_partition_rows, track_max_rows_per_vertex
from tests.test_large_graph_cycles import graph_with_hubs
from tests.test_task_sizes import (
    FEW_LARGE_TASKS,
    make_ring_edges,
    track_task_sizes_on_save,
)


def test_large_levels_aggregate_one_row_per_vertex(spark, monkeypatch):
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    settings = DetectionSettings(StopRule(max_cycles=2), min_pairs=1, partitions=4)
    with override_partition_rows(spark, 30):
        levels = detect_levels(
            make_edges_df(spark, graph_with_hubs()), settings=settings
        )
        first_level = next(levels)
        second_level = next(levels)
    assert second_level.stats.vertices == first_level.stats.communities
    assert second_level.stats.graph_weight == 2 * sum(
        w for _, _, w in graph_with_hubs()
    )
    assert max_row_counts == [1, 1]


def test_inter_community_edges_are_aggregated_in_bounded_tasks(spark, monkeypatch):
    task_sizes = track_task_sizes_on_save(spark, monkeypatch, local_moving)
    graph = Graph.from_edges(make_ring_edges(spark))
    with overridden(spark, FEW_LARGE_TASKS):
        local_moving.optimize_level(graph, StopRule(max_cycles=2), collapse=True)
    assert ("2", "16000") in task_sizes
