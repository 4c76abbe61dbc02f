"""Tests for connected components, k-cores, label propagation, PageRank and group expansion."""

from collections import defaultdict
from itertools import pairwise

import pytest

from kith.plans import cores
from kith.plans.components import connected_components
from kith.plans.cores import find_k_core
from kith.queries import communities, detection, graphs
from tests import brute_force
from tests.helpers import (
    assert_rows,
    make_edges_df,
    read_edge_rows,
    get_executed_plan,
    read_label_map,
    get_latest_output_folder,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def routed_dir(request):
    """Use the social dataset for the broadcast plan, the edge-case dataset for the shuffle plan."""
    if request.param == "broadcast":
        return request.getfixturevalue("social_dir")
    request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue("awkward_dir")


def test_connected_components(spark, routed_dir):
    component_by_vid = brute_force.find_components(read_edge_rows(routed_dir))
    component_ids = list(component_by_vid.values())
    expected = [
        (vid, component, component_ids.count(component))
        for vid, component in component_by_vid.items()
    ]
    assert_rows(graphs.connected_components(spark, routed_dir), expected)


def test_long_chain_is_single_component(spark):
    chain = make_edges_df(spark, [(a, b, 1) for a, b in pairwise(range(3000))])
    assert_rows(connected_components(chain), [(vid, 0, 3000) for vid in range(3000)])


def test_split_disconnected_communities(spark, data_dir):
    edges = read_edge_rows(data_dir)
    labels = brute_force.Level(edges, read_label_map(data_dir)).labels
    component_by_vid = brute_force.split_communities(edges, labels)
    components_by_label = defaultdict(set)
    for vid, label in labels.items():
        components_by_label[label].add(component_by_vid[vid])
    expected = [
        (vid, label, component_by_vid[vid], len(components_by_label[label]))
        for vid, label in labels.items()
    ]
    assert_rows(communities.split_disconnected_communities(spark, data_dir), expected)


def test_core_pruning_writes_core_edges(spark, routed_dir):
    edges = read_edge_rows(routed_dir)
    core = brute_force.core(edges, 5)
    neighbors = brute_force.neighbor_sets(edges)
    expected = [(vid, vid in core, len(nbrs & core)) for vid, nbrs in neighbors.items()]
    assert_rows(graphs.core_pruning(spark, routed_dir), expected)
    saved_df = spark.read.parquet(str(get_latest_output_folder(spark, "core_pruning")))
    assert_rows(saved_df, [(a, b, w) for a, b, w in edges if a in core and b in core])


def test_k_core_peeling_removes_entire_chain(spark):
    chain = make_edges_df(spark, [(a, b, 1) for a, b in pairwise(range(15))])
    assert_rows(
        find_k_core(chain, min_neighbors=2), [(vid, False, 0) for vid in range(15)]
    )


def test_k_core_peeling_updates_only_affected_vertices(spark, monkeypatch):
    ring_edges = [(v, (v + step) % 2000, 1) for v in range(2000) for step in (1, 2, 3)]
    tail_edges = [(v, v + step, 1) for v in range(-20, 0) for step in (1, 2, 3)]
    original_wave, state_row_counts = cores._wave, []

    def wave_spy(*args):
        state = original_wave(*args)
        assert "SortMergeJoin" not in get_executed_plan(state)
        state_row_counts.append(state.count())
        return state

    monkeypatch.setattr(cores, "_wave", wave_spy)
    expected = [(v, True, 6) for v in range(2000)]
    expected += [(v, False, max(0, v + 4)) for v in range(-20, 0)]
    assert_rows(find_k_core(make_edges_df(spark, ring_edges + tail_edges)), expected)
    assert len(state_row_counts) > 5 and max(state_row_counts) == 23


def test_label_propagation(spark, routed_dir):
    expected = brute_force.propagate_labels(read_edge_rows(routed_dir))
    assert_rows(detection.label_propagation(spark, routed_dir), expected.items())


def test_community_member_rank(spark, routed_dir):
    edges = read_edge_rows(routed_dir)
    labels = brute_force.Level(edges, read_label_map(routed_dir)).labels
    scores = brute_force.compute_member_ranks(edges, labels)
    expected = [(vid, labels[vid], score) for vid, score in scores.items()]
    assert_rows(communities.community_member_rank(spark, routed_dir), expected)


def test_group_expansion_keeps_members_and_never_worsens_conductance(spark, data_dir):
    adjacency = brute_force.build_positive_adjacency(read_edge_rows(data_dir))
    m = sum(sum(neighbor_weights.values()) for neighbor_weights in adjacency.values())

    def compute_conductance(members):
        weights = [
            (nbr, w) for vid in members for nbr, w in adjacency.get(vid, {}).items()
        ]
        volume = sum(w for _, w in weights)
        cut = sum(w for nbr, w in weights if nbr not in members)
        return cut / min(volume, m - volume) if volume else None

    seed_groups = defaultdict(set)
    expanded_groups = defaultdict(set)
    conductances = {}
    for group_id, vid in read_table_rows(data_dir, "group_members"):
        if vid is not None:
            seed_groups[group_id].add(vid)
    for group_id, vid, is_member, _, conductance in collect_rows(
        detection.group_expansion(spark, data_dir)
    ):
        assert is_member == (vid in seed_groups[group_id])
        expanded_groups[group_id].add(vid)
        conductances[group_id] = conductance

    assert conductances == pytest.approx(
        {
            group_id: compute_conductance(expanded_groups[group_id])
            for group_id in seed_groups
        }
    )
    for group_id, members in seed_groups.items():
        assert members <= expanded_groups[group_id]
        assert (conductances[group_id] or 0) <= (
            compute_conductance(members) or 0
        ) + 1e-12
