"""Check sketches, sampled estimates and vertex similarity search against exact results."""

import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from kith.errors import GraphWeightError
from kith.operators import estimates, similarity
from kith.operators.graph import Graph
from kith.operators.modularity import score_labelling
from kith.operators.similarity import similar_pairs
from kith.queries import communities, graphs
from kith.sources.tables import read_edges, read_labels
from tests.brute_force import Level, neighbor_sets
from tests.helpers import (
    assert_rows,
    make_edges_df,
    read_edge_rows,
    make_labels_df,
    read_label_map,
    collect_rows,
)


@pytest.fixture(params=["larger_social_dir", "awkward_dir"])
def sized_dir(request):
    return request.getfixturevalue(request.param)


def labelled(data_dir):
    return Level(read_edge_rows(data_dir), read_label_map(data_dir))


def test_graph_counts(spark, sized_dir):
    graph = labelled(sized_dir)
    exact = (
        len(graph.around),
        len({edge[:2] for edge in graph.edges}),
        len({graph.labels[vid] for vid in graph.around}),
    )
    assert collect_rows(graphs.approx_graph_counts(spark, sized_dir)) == [
        pytest.approx(exact, rel=0.02)
    ]


def test_community_reach(spark, sized_dir):
    graph = labelled(sized_dir)
    external_neighbors = defaultdict(set)
    for vid, neighbors in graph.around.items():
        external_neighbors[graph.labels[vid]] |= {
            n for n in neighbors if graph.labels[n] != graph.labels[vid]
        }
    exact = {
        community: len(vids) for community, vids in external_neighbors.items() if vids
    }
    estimated = dict(collect_rows(communities.approx_community_reach(spark, sized_dir)))
    assert estimated == pytest.approx(exact, rel=0.06)


def test_degree_quantiles(spark, sized_dir):
    degrees = sorted(Level(read_edge_rows(sized_dir)).k.values())
    quantiles = sorted(collect_rows(graphs.approx_degree_quantiles(spark, sized_dir)))
    assert [per_mille for per_mille, _ in quantiles] == [
        100,
        250,
        500,
        750,
        900,
        990,
        999,
    ]
    for per_mille, degree in quantiles:
        assert degree in degrees
        assert bisect_left(degrees, degree) <= (per_mille + 1) * len(degrees) / 1000 + 1
        assert (
            bisect_right(degrees, degree) >= (per_mille - 1) * len(degrees) / 1000 - 1
        )


def test_sampled_modularity_is_exact_when_sample_covers_graph(spark, awkward_dir):
    ((estimate, _),) = collect_rows(communities.sampled_modularity(spark, awkward_dir))
    assert estimate == pytest.approx(float(labelled(awkward_dir).q_full()))


def test_partial_sample_is_within_tolerance_and_independent_of_row_order(
    spark, larger_social_dir
):
    edges = read_edges(spark, larger_social_dir)
    labels = read_labels(spark, larger_social_dir)
    ((estimate, sample_size),) = collect_rows(
        estimates.sampled_modularity(edges, labels, draws=8000)
    )
    assert 0 < sample_size < 8400
    assert estimate == pytest.approx(
        float(labelled(larger_social_dir).q_full()), abs=0.02
    )
    reordered = estimates.sampled_modularity(edges.repartition(5), labels, draws=8000)
    assert_rows(reordered, [(estimate, sample_size)])


def test_large_table_uses_row_sampling_during_scan(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_labels(spark, data_dir).drop("weight_in")
    exact = score_labelling(
        Graph.from_edges(read_edges(spark, data_dir), labels)
    ).first()
    ((estimate, sample_size),) = collect_rows(
        communities.sampled_modularity(spark, data_dir)
    )
    assert 10_000 < sample_size <= 100_000
    assert estimate == pytest.approx(exact["q_full"], abs=0.02)


def test_sample_size_includes_duplicate_rows(spark):
    edges = make_edges_df(spark, [(1, 2, 1)] * 7 + [(2, 3, 0)])
    assert_rows(
        estimates.sampled_modularity(edges, make_labels_df(spark, {})), [(-0.5, 7)]
    )


def test_sampling_rejects_zero_weight_graph(spark):
    with pytest.raises(GraphWeightError):
        estimates.sampled_modularity(
            make_edges_df(spark, [(1, 2, 0)]), make_labels_df(spark, {})
        )


def test_similar_pairs_are_independent_of_chunk_size(spark, awkward_dir):
    neighbors = neighbor_sets(read_edge_rows(awkward_dir))
    expected = [
        (a, b, common, common / union)
        for a, b in combinations(
            sorted(vid for vid in neighbors if len(neighbors[vid]) >= 2), 2
        )
        for common, union in [
            (len(neighbors[a] & neighbors[b]), len(neighbors[a] | neighbors[b]))
        ]
        if 10 * common >= union
    ]
    actual_df = similar_pairs(
        read_edges(spark, awkward_dir), 0.1, min_neighbors=2, chunk_size=4
    )
    assert_rows(actual_df, expected)


def test_shared_hubs_do_not_cause_candidate_pair_explosion(spark):
    rng, hubs = random.Random(0), range(-200, 0)
    neighbor_lists = [rng.sample(hubs, 10) for _ in range(7800)]
    neighbor_lists += [
        list({*nbrs[:6], *rng.sample(hubs, 4)}) for nbrs in neighbor_lists[:200]
    ]
    edges = make_edges_df(
        spark,
        [(vid, hub, 1) for vid, nbrs in enumerate(neighbor_lists) for hub in nbrs],
    )
    chunks = similarity._neighbor_chunks(edges, 10, 2048)
    assert similarity._candidates(chunks, Fraction(2, 5), 32, 0.01).count() < 150_000

    matrix = np.array(
        [np.isin(hubs, nbrs) & (len(nbrs) == 10) for nbrs in neighbor_lists], np.float32
    )
    expected = {
        (a, int(b), int(common[b]), int(common[b]) / (20 - int(common[b])))
        for a, row in enumerate(matrix)
        for common in [matrix[:, row > 0].sum(axis=1)]
        for b in np.flatnonzero(common >= 6)
        if a < b
    }
    actual = set(collect_rows(similar_pairs(edges)))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 150
