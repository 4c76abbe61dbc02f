"""Tests for the stop rule sweep on a graph with too many edges for one task."""

from kith.queries.detection import stop_rule_sweep
from kith.runtime.session import create_small_dataframe
from tests.helpers import assert_rows, make_edges_df, collect_rows
from tests.test_end_sums import override_partition_rows, track_max_rows_per_vertex
from tests.test_large_graph_cycles import graph_with_hubs


def test_large_sweep_aggregates_one_row_per_vertex(spark, monkeypatch, tmp_path):
    make_edges_df(spark, graph_with_hubs()).write.parquet(
        f"{tmp_path}/graph_edges.parquet"
    )
    rules = [(1, 0, 0), (2, 2000, None)]
    configs = create_small_dataframe(
        spark, rules, "config_id bigint, min_advance int, advance int"
    )
    configs.write.parquet(f"{tmp_path}/run_configs.parquet")
    expected = collect_rows(stop_rule_sweep(spark, str(tmp_path)))
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    with override_partition_rows(spark, 150):
        assert_rows(stop_rule_sweep(spark, str(tmp_path)), expected)
    assert max_row_counts == [1]
