"""End-to-end runs on inputs too large for one task aggregate a single row per vertex."""

import pytest

from kith.plans.text_job import detect_from_text
from kith.queries import detection
from kith.runtime.session import create_small_dataframe
from tests.helpers import (
    assert_rows,
    make_edges_df,
    collect_rows,
    read_text_lines,
    write_edge_list,
)
from tests.test_end_sums import override_partition_rows, track_max_rows_per_vertex

TWO_STARS = [(1, 2, 1), (1, 3, 1), (4, 5, 1), (4, 6, 1)] * 60


def test_flatten_levels(spark, monkeypatch, tmp_path):
    make_edges_df(spark, TWO_STARS).write.parquet(f"{tmp_path}/graph_edges.parquet")
    expected = collect_rows(detection.flatten_levels(spark, str(tmp_path)))
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    with override_partition_rows(spark):
        assert_rows(detection.flatten_levels(spark, str(tmp_path)), expected)
    assert max_row_counts[0] == 1


def test_supplier_part_communities(spark, monkeypatch, tmp_path):
    lineitem_df = create_small_dataframe(
        spark, TWO_STARS, "l_suppkey bigint, l_partkey bigint"
    )
    lineitem_df.write.parquet(f"{tmp_path}/lineitem.parquet")
    expected = collect_rows(detection.supplier_part_communities(spark, str(tmp_path)))
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    with override_partition_rows(spark):
        assert_rows(detection.supplier_part_communities(spark, str(tmp_path)), expected)
    assert max_row_counts[0] == 1


def test_text_job_level_output(spark, monkeypatch, tmp_path):
    edge_list = write_edge_list(tmp_path / "edges.txt", TWO_STARS)
    detect_from_text(spark, edge_list, f"{tmp_path}/small")
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    with override_partition_rows(spark):
        detect_from_text(spark, edge_list, f"{tmp_path}/large")
    for name, expected_count in (("vertices.0", 6), ("edges.0", 4)):
        lines = read_text_lines(tmp_path / "large" / name)
        assert (lines, len(lines)) == (
            read_text_lines(tmp_path / "small" / name),
            expected_count,
        )
    assert max_row_counts[0] == 1


def test_text_job_summary(spark, monkeypatch, tmp_path):
    edge_list = write_edge_list(tmp_path / "edges.txt", TWO_STARS)
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    with override_partition_rows(spark):
        summary = detect_from_text(spark, edge_list, f"{tmp_path}/out").summary
    assert (summary.vertices, summary.edges, summary.density) == (
        6,
        4,
        pytest.approx(4 / 15),
    )
    assert max_row_counts[0] == 1
