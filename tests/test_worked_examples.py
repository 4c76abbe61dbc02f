"""Check query results on a small dataset against hand-computed values.

Two triangles, 1-2-3 and 4-5-6, are joined by edge 3-4, and 7 is a leaf attached to 6. The weighted
degrees of 1 to 7 are 3, 3, 3, 3, 2, 5, 3, so m is 22. The community labels are 1, 4 and 7, with
total degrees 9, 10 and 3.
"""

from math import log

import pytest

from kith.operators.edges import keep_top_edges
from kith.queries import catalog
from kith.sources.tables import read_edges
from tests.awkward_tables import write_table
from tests.helpers import assert_rows

EDGES = [(1, 2, 1), (2, 1, 1), (2, 3, None), (1, 3, 1), (3, 4, 1)]
EDGES += [(4, 5, 1), (5, 6, 1), (4, 6, 1), (6, 7, 3)]


def vertex_line(level, vid, community, sigma_total, internal_weight, degree):
    record = f"community:{community},SigmaTotal:{sigma_total},internalWeight:{internal_weight},nodeWeight:{degree}"
    return f"vertices.{level}", f"({vid},{{{record}}})"


# Path 1-2-3-4 with weights 2, 1, 2. Vertex 9's invalid record and the truncated line are synthetic.
LEVEL_LINES = [vertex_line(0, 1, 2, 5, 0, 2), vertex_line(0, 2, 2, 5, 0, 3)]
LEVEL_LINES += [vertex_line(0, 3, 4, 5, 0, 3), vertex_line(0, 4, 4, 5, 0, 2)]
LEVEL_LINES += [vertex_line(0, 9, 9, 7, 0, 2), ("edges.0", "Edge(9,")]
LEVEL_LINES += [("edges.0", f"Edge({edge})") for edge in ("1,2,2", "2,3,1", "3,4,2")]
LEVEL_LINES += [vertex_line(1, 2, 4, 10, 4, 1), vertex_line(1, 4, 4, 10, 4, 1)]
LEVEL_LINES += [("edges.1", "Edge(2,4,1)")]

# Current labels split 1-6 into 3 + 3 and past labels into 2 + 4; contingency counts are 2, 1, 3.
ENTROPY_SUM = log(2) + (log(3) - 2 / 3 * log(2))
JOINT_ENTROPY = log(3) / 3 + log(6) / 6 + log(2) / 2

MODULARITY_TERMS = [
    (1, 1, 3, 39),
    (2, 1, 3, 39),
    (3, 1, 2, 17),
    (4, 4, 2, 14),
    (5, 4, 2, 24),
]

EXPECTED = {
    "graph_summary": [(7, 9, 8, 0, 22, 9 / 21, 8 / 21)],
    "vertex_modularity": [(*row, row[-1] / 484) for row in MODULARITY_TERMS]
    + [(6, 4, 2, -6, 0.0), (7, 7, 0, -9, 0.0)],
    "modularity": [(22, 3, 133 / 484, 118 / 484)],
    "triangle_cohesion": [(1, 1, 1, 1, 1.0), (2, 1, 1, 1, 1.0), (3, 1, 1, 1, 1 / 3)]
    + [(4, 4, 1, 1, 1 / 3), (5, 4, 1, 1, 1.0), (6, 4, 1, 1, 1 / 3), (7, 7, 0, 0, None)],
    "bridge_vertices": [(3, 1, 3, 1, 1, 4 / 9), (4, 4, 3, 1, 1, 4 / 9)]
    + [(6, 4, 3, 1, 1, 4 / 9), (7, 7, 1, 1, 1, 0.0)],
    "community_quality": [
        (1, 3, 4, 1, 1 / 9, 1.0, 95 / 484),
        (4, 3, 3, 4, 0.4, 1.0, 32 / 484),
    ]
    + [(7, 1, 0, 3, 1.0, None, -9 / 484)],
    "community_merge_gains": [(4, 7, 3, 72 / 484, True), (7, 4, 3, 72 / 484, True)],
    "community_topics": [(1, 3, "art", 2 / 3, 10 / 9), (4, 2, "art", 1 / 2, 5 / 6)],
    "labelling_agreement": [(6, 2, 2, 2 - 2 * JOINT_ENTROPY / ENTROPY_SUM, 12 / 37)],
    "community_drift": [
        (10, 2, 1, 1, 2, 2 / 3),
        (20, 4, 2, 4, 3, 3 / 4),
        (30, 1, 0, None, 0, 0.0),
    ],
    "community_events": [(1, 3, "continued", 1, 10), (4, 3, "continued", 1, 20)]
    + [(7, 1, "new", 0, None)],
    "group_match_scores": [
        (1, 3, 1, 2, 2 / 3),
        (2, 2, 7, 1, 2 / 3),
        (3, 1, None, 0, 0.0),
    ],
    "saved_levels_flatten": [(vid, 4, 1, True) for vid in (1, 2, 3, 4)]
    + [(9, 9, 0, False)],
    "saved_levels_tree": [
        (0, 2, 2, 2, 4),
        (0, 4, 2, 2, 4),
        (0, 9, 1, 1, None),
        (1, 4, 2, 4, None),
    ],
    "saved_levels_audit": [(0, 1, 5, 3, 12, 1, 1, 0), (1, 0, 2, 1, 10, 0, 0, 0)],
    "saved_levels_modularity": [(0, 12, 3, 8 / 12 - 54 / 144), (1, 10, 1, 0.0)],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    labels = [
        (vid, label, None)
        for vid, label in enumerate([1, 1, 1, 4, 4, 4, None], start=1)
    ]
    past_labels = enumerate([10, 10, 20, 20, 20, 20, None, 30], start=1)
    topics = enumerate(["art", "art", "law", "law", "art", None], start=1)
    group_members = [(1, 1), (1, 1), (1, 2), (1, 4), (1, None), (2, 6), (2, 7), (3, 99)]
    write_table(data_dir, "graph_edges", "src dst w", EDGES)
    write_table(data_dir, "vertex_states", "vid community weight_in", labels)
    write_table(data_dir, "past_labels", "vid community", past_labels)
    write_table(data_dir, "vertex_topics", "vid topic", topics)
    write_table(data_dir, "group_members", "group_id vid", group_members)
    write_table(data_dir, "level_lines", "folder line", LEVEL_LINES)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, small_dir, name):
    assert_rows(catalog()[name](spark, small_dir), EXPECTED[name])


def test_keeps_highest_weight_edge_per_vertex(spark, small_dir):
    assert_rows(
        keep_top_edges(read_edges(spark, small_dir), per_vertex=1),
        [
            (1, 2, 2, True),
            (1, 3, 1, False),
            (3, 4, 1, False),
            (4, 5, 1, False),
            (6, 7, 3, True),
        ],
    )
