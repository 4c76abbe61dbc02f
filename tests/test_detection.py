"""Tests for multi-level detection: known results, invariants, persisted levels and resuming."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from kith.errors import ResumeError
from kith.operators.compaction import label_leaves, write_collapsed
from kith.plans.detection import DetectionSettings, detect_communities, detect_levels
from kith.queries import detection
from kith.sources.level_store import LevelStore
from tests import brute_force
from tests.helpers import (
    assert_rows,
    make_edges_df,
    read_edge_rows,
    get_latest_output_folder,
    collect_rows,
    read_table_rows,
    read_text_lines,
)

PADDING = "".join(map(chr, range(0x21)))
ALWAYS_COLLAPSE = DetectionSettings(min_pairs=1)


def ring_of_triangles(num_triangles):
    """Return the edges of triangles 0-1-2, 3-4-5, etc., each connected to the next by one edge."""
    offsets = range(0, 3 * num_triangles, 3)
    triangle_edges = [
        (i + a, i + b, 1) for i in offsets for a, b in ((0, 1), (1, 2), (0, 2))
    ]
    return triangle_edges + [(i + 2, (i + 3) % (3 * num_triangles), 1) for i in offsets]


def level_records(levels):
    return [
        (n, *record) for n, level in enumerate(levels) for record in level.records()
    ]


def test_level_without_edges_has_zero_clamped_modularity(spark):
    disjoint_triangles = [
        edge for edge in ring_of_triangles(2) if edge[0] // 3 == edge[1] // 3
    ]
    result = detect_communities(
        make_edges_df(spark, disjoint_triangles).drop("w"), settings=ALWAYS_COLLAPSE
    )
    assert [(level.stats.q, level.stats.q_full) for level in result.levels] == [
        (0.5, 0.5),
        (0, 0.5),
    ]
    assert_rows(result.last.vertices, [(1, 1, 6, 6, 0, False), (4, 4, 6, 6, 0, False)])
    assert result.best.number == 0


def test_zero_totals_after_collapse_merges_more_eagerly(spark):
    edges = ring_of_triangles(4)
    settings = DetectionSettings(
        min_pairs=1, zero_totals_after_collapse=True, partitions=3
    )
    expected = brute_force.compute_levels(edges, min_pairs=1, zero_totals=True)
    assert level_records(expected) != level_records(
        brute_force.compute_levels(edges, min_pairs=1)
    )
    result = detect_communities(make_edges_df(spark, edges), settings=settings)
    assert_rows(result.vertices(), level_records(expected))


def test_detection_can_start_from_collapsed_leaves(spark, tmp_path):
    edges = make_edges_df(spark, ring_of_triangles(2) + [(0, 10, 2), (4, 11, 1)])
    collapsed_edges, collapsed_labels = write_collapsed(
        edges, label_leaves(edges), str(tmp_path)
    )
    first_level = next(detect_levels(collapsed_edges, labels=collapsed_labels))
    expected = brute_force.Level(ring_of_triangles(2), weight_in={0: 4, 4: 2}).run()
    assert_rows(first_level.vertices, expected.records())


@pytest.mark.parametrize("seed", range(3))
def test_detection_depends_only_on_id_order_and_weight_ratios(spark, seed):
    rng = random.Random(seed)
    edges = [
        (rng.randrange(30), rng.randrange(30), rng.randint(-1, 5)) for _ in range(70)
    ]
    paths = brute_force.label_paths(brute_force.compute_levels(edges, min_pairs=1))

    ids = sorted(rng.randrange(-(2**63), 2**63) for _ in range(30))
    scale = 1000 ** (2 * seed)
    symmetric_edges = [
        (ids[x], ids[y], w * scale) for a, b, w in edges for x, y in ((a, b), (b, a))
    ]
    rng.shuffle(symmetric_edges)
    settings = DetectionSettings(min_pairs=1, partitions=seed + 1)
    result = detect_communities(
        make_edges_df(spark, symmetric_edges), settings=settings
    )

    expected = [
        (ids[vid], [ids[label] for label in path]) for vid, path in paths.items()
    ]
    assert_rows(result.memberships().select("vid", "path"), expected)


def test_community_levels_are_saved_as_tables(spark, data_dir):
    expected = brute_force.compute_levels(read_edge_rows(data_dir))
    assert len(expected) > 1
    assert_rows(detection.community_levels(spark, data_dir), level_records(expected))

    saved_levels = LevelStore(
        spark, str(get_latest_output_folder(spark, "community_levels"))
    ).levels()
    for level, reference in zip(saved_levels, expected, strict=True):
        assert_rows(level.edges, reference.edges)
        assert (level.stats.graph_weight, level.stats.edges) == (
            expected[0].m,
            len(reference.edges),
        )
        assert (level.stats.q, level.stats.q_full) == (
            reference.q(),
            reference.q_full(),
        )


def test_eager_community_levels(spark, awkward_dir):
    expected = brute_force.compute_levels(read_edge_rows(awkward_dir), zero_totals=True)
    assert_rows(
        detection.eager_community_levels(spark, awkward_dir), level_records(expected)
    )


def test_level_stats_and_report_files(spark, awkward_dir):
    expected = []
    for n, level in enumerate(brute_force.compute_levels(read_edge_rows(awkward_dir))):
        (prev_num_moved, _, _), (num_moved, num_communities, q_full) = level.trace[-2:]
        cycle_stats = (len(level.trace), prev_num_moved + num_moved)
        sizes = (len(level.labels), num_communities)
        expected.append((n, level.m, *cycle_stats, *sizes, float(level.q()), q_full))
    assert_rows(detection.level_stats(spark, awkward_dir), expected)

    output_dir = get_latest_output_folder(spark, "level_stats")
    for n, m, num_cycles, num_moved, *_ in expected:
        modularity_history = [f"({row[0]},{row[6]})" for row in expected[: n + 1]]
        assert (
            read_text_lines(output_dir / f"compact.modularity.{n}")
            == modularity_history
        )
        assert (
            output_dir / f"weight.cycles.modified.{n}"
        ).read_text().splitlines() == [
            f"Weight of the graph: {m}",
            f"Cycles of the algorithm: {num_cycles}",
            f"Vertices modified: {num_moved}",
        ]


def test_level_edges(spark, awkward_dir):
    levels = brute_force.compute_levels(read_edge_rows(awkward_dir))
    edges = [(n, *edge) for n, level in enumerate(levels) for edge in level.edges]
    expected = [(n, a, b, w, f"Edge({a},{b},{w})") for n, a, b, w in edges]
    assert_rows(detection.level_edges(spark, awkward_dir), expected)


def test_flatten_levels(spark, awkward_dir):
    levels = brute_force.compute_levels(read_edge_rows(awkward_dir))
    best_level = max(range(len(levels)), key=lambda n: levels[n].q_full())
    paths = brute_force.label_paths(levels)
    expected = [
        (vid, path, path[-1], best_level, path[best_level])
        for vid, path in paths.items()
    ]
    assert_rows(detection.flatten_levels(spark, awkward_dir), expected)


def test_resumed_run_matches_uninterrupted_run(spark, awkward_dir):
    records = level_records(brute_force.compute_levels(read_edge_rows(awkward_dir)))
    expected = [(*record[:-1], record[0] == 0) for record in records]
    assert_rows(detection.community_detection_resume(spark, awkward_dir), expected)


def test_resume_recomputes_partially_written_levels_and_rejects_mismatched_runs(
    spark, tmp_path
):
    edges = make_edges_df(spark, ring_of_triangles(3))
    output_dir = str(tmp_path)
    expected = collect_rows(
        detect_communities(edges, output_dir, ALWAYS_COLLAPSE).vertices()
    )

    # Truncate the manifest to simulate a crash in the middle of a write.
    (manifest,) = tmp_path.glob("level=1/*/manifest.json")
    manifest.write_text("")
    resumed = detect_communities(edges, output_dir, ALWAYS_COLLAPSE, resume=True)
    assert [level.restored for level in resumed.levels] == [True, False]
    assert_rows(resumed.vertices(), expected)

    fully_restored = detect_communities(edges, output_dir, ALWAYS_COLLAPSE, resume=True)
    assert [level.restored for level in fully_restored.levels] == [True, True]
    assert_rows(fully_restored.vertices(), expected)

    with pytest.raises(FileExistsError):
        detect_communities(edges, output_dir, ALWAYS_COLLAPSE)
    with pytest.raises(ResumeError):
        detect_communities(edges, output_dir, resume=True)
    with pytest.raises(ResumeError):
        detect_communities(
            edges.filter("src > 0"), output_dir, ALWAYS_COLLAPSE, resume=True
        )


def test_connected_communities_are_connected_and_preserve_best_modularity(
    spark, awkward_dir
):
    edges = read_edge_rows(awkward_dir)
    labels = dict(
        collect_rows(detection.connected_community_detection(spark, awkward_dir))
    )
    assert brute_force.split_communities(edges, labels) == labels
    best_modularity = max(level.q_full() for level in brute_force.compute_levels(edges))
    assert brute_force.Level(edges, labels).q_full() >= best_modularity - Fraction(
        1, 1000
    )


def test_refinement_starts_from_best_level_and_never_reduces_modularity(
    spark, data_dir
):
    edges = read_edge_rows(data_dir)
    levels = brute_force.compute_levels(edges)
    best_level = max(range(len(levels)), key=lambda n: levels[n].q_full())
    initial_labels = {
        vid: path[best_level] for vid, path in brute_force.label_paths(levels).items()
    }
    candidates = [
        brute_force.Level(edges, initial_labels),
        brute_force.Level(edges, initial_labels).run(),
    ]
    final_labels = max(candidates, key=brute_force.Level.q_full).labels
    expected = [(vid, initial_labels[vid], final_labels[vid]) for vid in initial_labels]
    assert_rows(detection.refined_communities(spark, data_dir), expected)


def test_named_communities_compare_handles_by_code_point(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "named_edges")
    trimmed = [
        ((a or "").strip(PADDING), (b or "").strip(PADDING), w) for a, b, w in rows
    ]
    edges = [(a, b, 1 if w is None else w) for a, b, w in trimmed if a and b]
    paths = brute_force.label_paths(brute_force.compute_levels(edges))
    community_sizes = Counter(path[-1] for path in paths.values())
    expected = [
        (handle, path[-1], community_sizes[path[-1]]) for handle, path in paths.items()
    ]
    assert_rows(detection.named_community_detection(spark, awkward_dir), expected)
    quarantine_dir = (
        get_latest_output_folder(spark, "named_community_detection") / "quarantine"
    )
    assert (
        spark.read.parquet(str(quarantine_dir)).count() == len(rows) - len(edges) == 4
    )


def test_supplier_part_communities(spark, data_dir):
    line_items = read_table_rows(data_dir, "lineitem", ["l_suppkey", "l_partkey"])
    edges = [
        ((0, s), (1, p), 1) for s, p in line_items if s is not None and p is not None
    ]
    vertex_types = ["supplier", "part"]
    expected = [
        (vertex_types[type_id], key, vertex_types[path[-1][0]], path[-1][1])
        for (type_id, key), path in brute_force.label_paths(
            brute_force.compute_levels(edges)
        ).items()
    ]
    assert_rows(detection.supplier_part_communities(spark, data_dir), expected)
