"""Tests for detection variants (signed, bipartite, sliced layout, overlapping) and sharding."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pytest

from kith import detect_communities
from kith.operators.adjacency import SlicedAdjacency
from kith.queries import detection
from kith.runtime.settings import BROADCAST_BYTES, PARTITION_ROWS, overridden
from kith.sources.tables import read_edges
from tests import brute_force
from tests.helpers import assert_rows, read_edge_rows, get_latest_output_folder


def get_best_level_labels(edges):
    levels = brute_force.compute_levels(edges)
    best_level = max(range(len(levels)), key=lambda n: levels[n].q_full())
    return {
        vid: path[best_level] for vid, path in brute_force.label_paths(levels).items()
    }


def find_graphs_degraded_by_splitting(count):
    """Yield random signed graphs whose best level loses over 0.01 modularity when split."""
    rng = random.Random(0)
    while count:
        edges = [(*rng.sample(range(9), 2), rng.randint(-5, 8)) for _ in range(12)]
        if sum(w for *_, w in edges) > 0:
            labels = get_best_level_labels(edges)
            split_level = brute_force.Level(
                edges, brute_force.split_communities(edges, labels)
            )
            if split_level.q_full() < brute_force.Level(edges, labels).q_full() - 0.01:
                count -= 1
                yield edges


def best_connected_modularity(edges):
    """Return the maximum modularity with connected communities, by exhaustive search."""
    graph = brute_force.Level(edges)
    contributions = {}
    for size in range(1, len(graph.k) + 1):
        for members in map(frozenset, combinations(graph.k, size)):
            internal_edges = [e for e in edges if members >= set(e[:2])] + [
                (v, v, 0) for v in members
            ]
            if len(set(brute_force.find_components(internal_edges).values())) == 1:
                null_model_term = (sum(graph.k[vid] for vid in members) / graph.m) ** 2
                contributions[members] = (
                    2 * sum(w for *_, w in internal_edges) / graph.m - null_model_term
                )

    @cache
    def maximize(remaining):
        candidates = [
            members
            for members in contributions
            if members <= remaining and min(remaining) in members
        ]
        return max(
            (
                contributions[members] + maximize(remaining - members)
                for members in candidates
            ),
            default=0,
        )

    return maximize(frozenset(graph.k))


def test_sliced_layout_sends_only_deltas_at_every_level(spark, social_dir, monkeypatch):
    original_step = SlicedAdjacency.step
    step_calls = []
    monkeypatch.setattr(
        SlicedAdjacency,
        "step",
        lambda *args: step_calls.append(1) or original_step(*args),
    )
    with overridden(spark, {BROADCAST_BYTES: "0", PARTITION_ROWS: "4000"}):
        levels = detect_communities(read_edges(spark, social_dir)).levels
    expected = brute_force.compute_levels(read_edge_rows(social_dir))
    # Each level's first cycle and final pass also run on the pinned arcs.
    assert len(expected) > 1 and len(step_calls) == 0
    for level, reference in zip(levels, expected, strict=True):
        assert (level.stats.cycles, level.stats.q_full) == (
            len(reference.trace),
            reference.q_full(),
        )
        assert_rows(level.vertices, reference.records())


def test_overlapping_communities(spark, awkward_dir):
    adjacency, personas = (
        brute_force.build_positive_adjacency(read_edge_rows(awkward_dir)),
        {},
    )
    for vid, neighbours in adjacency.items():
        ego_net_edges = [
            (a, b, 1)
            for a in neighbours
            for b in neighbours
            if a == b or b in adjacency[a]
        ]
        personas |= {
            (vid, nbr): (vid, component)
            for nbr, component in brute_force.find_components(ego_net_edges).items()
        }
    levels = brute_force.compute_levels(
        [
            (personas[a, b], personas[b, a], adjacency[a][b])
            for a, b in personas
            if a < b
        ]
    )
    paths = brute_force.label_paths(levels)
    weights = Counter()
    for vid, nbr in personas:
        weights[vid, *paths[personas[vid, nbr]][-1]] += adjacency[vid][nbr]
    expected = [
        (*key, w, w / sum(adjacency[key[0]].values())) for key, w in weights.items()
    ]
    assert_rows(detection.overlapping_communities(spark, awkward_dir), expected)


def test_shards_are_balanced_follow_hierarchy_and_are_independently_readable(
    spark, awkward_dir
):
    edges = read_edge_rows(awkward_dir)
    paths = brute_force.label_paths(brute_force.compute_levels(edges))
    sorted_vids = sorted(paths, key=lambda vid: (paths[vid][::-1], vid))
    shard_by_vid = {
        vid: 5 * rank // len(sorted_vids) for rank, vid in enumerate(sorted_vids)
    }
    expected = [
        (
            vid,
            shard_by_vid[vid],
            sum(
                w
                for nbr, w in neighbours.items()
                if shard_by_vid[nbr] != shard_by_vid[vid]
            ),
        )
        for vid, neighbours in brute_force.build_positive_adjacency(edges).items()
    ]
    assert_rows(detection.balanced_shards(spark, awkward_dir, shards=5), expected)

    shard_df = spark.read.parquet(
        str(get_latest_output_folder(spark, "balanced_shards") / "edges/shard=3")
    )
    incident_edges = [
        edge
        for edge in brute_force.merge_edges(edges)
        if 3 in (shard_by_vid[edge[0]], shard_by_vid[edge[1]])
    ]
    assert_rows(shard_df.select("src", "dst", "w"), incident_edges)
