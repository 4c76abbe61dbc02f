"""Check single-level local moving and the jobs built on it against the brute-force model."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from kith.operators.graph import Graph
from kith.operators.moves import Direction, move_scores, run_cycle
from kith.plans.local_moving import optimize_level
from kith.plans.stopping import StopRule
from kith.queries import detection
from kith.queries.shared_sql import CHANGES_CTE
from kith.queries.updates import EDGE_CHANGES_MERGE_SQL
from kith.sources.membership_store import MembershipStore
from tests.brute_force import Level, neighbor_sets
from tests.helpers import (
    assert_rows,
    make_edges_df,
    read_edge_rows,
    read_label_map,
    get_latest_output_folder,
    run_sql,
    read_table_rows,
)

TWO_TRIANGLES = [(1, 2, 1), (2, 3, 1), (1, 3, 1), (11, 12, 1), (12, 13, 1), (11, 13, 1)]


def make_graph(spark, edges):
    return Graph.from_edges(make_edges_df(spark, edges))


def final_rows(level):
    return [
        (v, c, total, moved, len(level.trace))
        for v, c, total, _, _, moved in level.records()
    ]


@pytest.mark.parametrize(
    ("rule", "pair_moves", "last_pair"),
    [
        (StopRule(), [0], 1),
        (StopRule(), [50, 20, 10], None),
        (StopRule(), [50, 20, 19, 3], 3),
        (StopRule(), [50, 20, 18, 0], 4),
        (StopRule(2000, 1), [50, 20, 10], 2),
        (StopRule(1, 2), [50, 60, 10, 10], 4),
        (StopRule(0, 0), [50, 20], 1),
        (StopRule(max_cycles=4), [50, 20, 10], 2),
    ],
)
def test_stop_rule(rule, pair_moves, last_pair):
    assert rule.last_pair(pair_moves) == last_pair


def test_tie_break_picks_largest_label_without_fallback_to_second_best(spark):
    cycle = run_cycle(make_graph(spark, [(5, 1, 1), (5, 9, 1)]), Direction.LOWER)
    assert cycle.moved == 1
    assert_rows(cycle.vertices.select("vid", "community"), [(1, 1), (5, 5), (9, 5)])


def test_self_loops_and_parallel_edges(spark):
    edges = [(1, 1, 3), (1, 2, 1), (1, 2, 4), (2, 1, 2), (2, 3, 1)]
    result = optimize_level(make_graph(spark, edges))
    assert [cycle.moved for cycle in result.cycles] == [2, 0, 1, 0]
    expected = [
        (1, 1, 22, 0, 13, False),
        (2, 1, 22, 0, 8, False),
        (3, 1, 22, 0, 1, False),
    ]
    assert_rows(result.vertices, expected)


def test_scores_stay_exact_beyond_64_bits(spark):
    edges = [(a, b, 10**17 + n) for n, (a, b, _) in enumerate(TWO_TRIANGLES)] + [
        (3, 11, 1)
    ]
    graph = make_graph(spark, edges)
    expected = Level(edges)
    scores = {(row.vid, row.com): int(row.dq_m) for row in move_scores(graph).collect()}
    assert scores[1, 2] == expected.m * 10**17 - expected.k[1] * expected.k[2] > 2**64

    result = optimize_level(graph)
    assert_rows(result.vertices, expected.run().records())
    assert result.q == expected.q() != Fraction(1, 2)


def test_local_moving(spark, data_dir):
    expected = final_rows(Level(read_edge_rows(data_dir)).run())
    assert_rows(detection.local_moving(spark, data_dir), expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_local_moving_without_broadcasts(spark, awkward_dir):
    expected = final_rows(Level(read_edge_rows(awkward_dir)).run())
    assert_rows(detection.local_moving(spark, awkward_dir), expected)


def test_cycle_trace(spark, awkward_dir):
    trace = Level(read_edge_rows(awkward_dir)).run().trace
    expected = [(cycle, *stats) for cycle, stats in enumerate(trace, start=1)]
    assert_rows(detection.cycle_trace(spark, awkward_dir), expected)


def test_stop_rule_sweep_matches_separate_runs(spark, awkward_dir):
    expected = []
    for config_id, *settings in read_table_rows(awkward_dir, "run_configs"):
        trace = (
            Level(read_edge_rows(awkward_dir))
            .run(*[1 if s is None else s for s in settings])
            .trace
        )
        expected.append(
            (config_id, len(trace), trace[-2][0] + trace[-1][0], *trace[-1][1:])
        )
    assert_rows(detection.stop_rule_sweep(spark, awkward_dir), expected)


def test_warm_start_moving(spark, awkward_dir):
    weight_in = {
        vid: weight or 0
        for vid, _, weight in read_table_rows(awkward_dir, "vertex_states")
    }
    level = Level(read_edge_rows(awkward_dir), read_label_map(awkward_dir), weight_in)
    initial_labels = level.labels
    expected = [
        (vid, initial_labels[vid], label, total)
        for vid, label, total, *_ in level.run().records()
    ]
    assert_rows(detection.warm_start_moving(spark, awkward_dir), expected)


def test_incremental_communities_move_only_affected_vertices_and_publish(
    spark, awkward_dir
):
    edges = [row[:3] for row in run_sql(EDGE_CHANGES_MERGE_SQL, awkward_dir).fetchall()]
    changed_edges = run_sql(
        f"WITH {CHANGES_CTE} SELECT src, dst FROM changes", awkward_dir
    ).fetchall()
    level = Level(edges, read_label_map(awkward_dir))
    initial_labels = level.labels
    level.run(movable={vid for pair in changed_edges for vid in pair})

    expected = [(vid, initial_labels[vid], level.labels[vid]) for vid in level.around]
    assert_rows(detection.incremental_communities(spark, awkward_dir), expected)
    store = MembershipStore(
        spark, str(get_latest_output_folder(spark, "incremental_communities"))
    )
    assert_rows(store.read(), level.labels.items())


def test_hub_free_communities(spark, awkward_dir):
    edges = read_edge_rows(awkward_dir)
    is_hub = {
        vid: len(neighbors) > 100 for vid, neighbors in neighbor_sets(edges).items()
    }
    assert any(is_hub.values())
    labels = (
        Level([e for e in edges if not is_hub[e[0]] and not is_hub[e[1]]]).run().labels
    )
    expected = [
        (vid, hub, None if hub else labels.get(vid, vid)) for vid, hub in is_hub.items()
    ]
    assert_rows(detection.hub_free_communities(spark, awkward_dir), expected)


def test_stable_cores(spark, awkward_dir):
    edges = read_edge_rows(awkward_dir)
    forward_labels = Level(edges).run().labels
    reverse_labels = Level([(-a, -b, w) for a, b, w in edges]).run().labels
    label_pairs = {
        vid: (label, -reverse_labels[-vid]) for vid, label in forward_labels.items()
    }
    core_sizes = Counter(label_pairs.values())
    min_vids = {
        labels: vid for vid, labels in sorted(label_pairs.items(), reverse=True)
    }
    expected = [
        (vid, *labels, min_vids[labels], core_sizes[labels])
        for vid, labels in label_pairs.items()
    ]
    assert_rows(detection.stable_cores(spark, awkward_dir), expected)


def expected_subcommunities(data_dir):
    graph = Level(read_edge_rows(data_dir), read_label_map(data_dir))
    internal_edges, subcommunity_labels = defaultdict(list), {}
    for a, b, w in graph.edges:
        if graph.labels[a] == graph.labels[b]:
            internal_edges[graph.labels[a]].append((a, b, w))
    for edges in internal_edges.values():
        subcommunity_labels |= Level(edges).run().labels
    return [
        (vid, graph.labels[vid], subcommunity_labels.get(vid, vid))
        for vid in graph.around
    ]


def test_subcommunities(spark, data_dir):
    assert_rows(
        detection.subcommunities(spark, data_dir), expected_subcommunities(data_dir)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_subcommunities_without_broadcasts(spark, awkward_dir):
    assert_rows(
        detection.subcommunities(spark, awkward_dir),
        expected_subcommunities(awkward_dir),
    )


def test_weekly_communities(spark, awkward_dir):
    edges_by_week = defaultdict(list)
    added_edges = run_sql(
        f"WITH {CHANGES_CTE} SELECT src, dst, w, changed_at::DATE FROM adds",
        awkward_dir,
    )
    for *edge, day in added_edges.fetchall():
        edges_by_week[day - timedelta(days=day.weekday())].append(edge)
    expected = [
        (week, vid, label)
        for week, edges in edges_by_week.items()
        for vid, label in Level(edges).run().labels.items()
    ]
    assert_rows(detection.weekly_communities(spark, awkward_dir), expected)
