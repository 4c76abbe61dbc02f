"""Tests against values computed independently of both the library and the brute-force model."""

from fractions import Fraction

import pytest

from kith import DetectionSettings, Graph, detect_communities
from kith.operators.moves import with_best_community
from kith.sources.tables import read_table
from tests.helpers import assert_rows, make_edges_df

# A five-vertex clique with two tails. The fixture adds each edge in both directions, so m is 72.
PAIRS = [
    (1, 2),
    (1, 3),
    (1, 4),
    (1, 5),
    (1, 6),
    (2, 3),
    (2, 4),
    (2, 5),
    (3, 4),
    (3, 5),
    (3, 20),
]
PAIRS += [(4, 5), (6, 8), (8, 10), (10, 12), (15, 17), (15, 19), (19, 20)]


@pytest.fixture
def clique_with_tails(spark):
    return make_edges_df(
        spark, [(*endpoints, 1) for a, b in PAIRS for endpoints in ((a, b), (b, a))]
    )


def test_initial_best_communities(clique_with_tails):
    best_df = with_best_community(Graph.from_edges(clique_with_tails)).filter(
        "vid <= 6"
    )
    expected = [
        (1, 6, 104),
        (2, 5, 80),
        (3, 20, 104),
        (4, 5, 80),
        (5, 4, 80),
        (6, 8, 128),
    ]
    assert_rows(best_df.selectExpr("vid", "best", "bigint(dq_m)"), expected)


def test_tail_communities_merge_after_collapse(clique_with_tails):
    levels = detect_communities(
        clique_with_tails, settings=DetectionSettings(min_pairs=1)
    ).levels
    assert [level.stats.q for level in levels] == [
        Fraction(n, 72**2) for n in (1896, 2280, 2280)
    ]
    assert_rows(levels[1].edges, [(4, 8, 2), (4, 19, 2), (8, 10, 2), (15, 19, 2)])
    assert_rows(
        levels[2].vertices.select("vid", "s_tot", "weight_in", "s_in"),
        [(4, 44, 40, 4), (8, 14, 12, 2), (15, 14, 12, 2)],
    )


@pytest.mark.parametrize(
    ("zero_totals", "upper_levels"),
    [
        (False, [(100, 4942, 30, 1095899350, 6), (30, 435, 16, 1117824942, 4)]),
        (True, [(100, 4942, 17, 1077076092, 6), (17, 136, 7, 738632214, 4)]),
    ],
)
def test_supplier_part_level_stats(spark, larger_social_dir, zero_totals, upper_levels):
    lineitem_df = read_table(spark, larger_social_dir, "lineitem")
    result = detect_communities(
        lineitem_df.selectExpr("l_suppkey AS src", "1000000 + l_partkey AS dst"),
        settings=DetectionSettings(zero_totals_after_collapse=zero_totals),
    )
    level_stats = [
        (s.vertices, s.edges, s.communities, s.q * s.graph_weight**2, s.cycles)
        for s in (level.stats for level in result.levels)
    ]
    assert level_stats == [(2100, 51731, 100, 950200266, 6), *upper_levels]
