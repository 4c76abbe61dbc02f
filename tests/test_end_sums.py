"""Vertex tables for large graphs are built without aggregating one row per edge endpoint."""

import pytest
from pyspark.errors import ArithmeticException

from kith.errors import InputError
from kith.operators.end_sums import end_sums
from kith.operators.graph import Graph, build_vertex_table
from kith.runtime.session import create_small_dataframe
from kith.runtime.settings import PARTITION_ROWS, overridden
from kith.sources.tables import read_labelled_graph
from tests.helpers import assert_rows, make_edges_df, collect_rows
from tests.test_large_graph_cycles import graph_with_hubs


def override_partition_rows(spark, rows=200):
    return overridden(spark, {PARTITION_ROWS: str(rows)})


def track_max_rows_per_vertex(monkeypatch):
    """Patch ``end_sums`` to record the maximum rows aggregated per vertex in each vertex table."""
    max_row_counts = []

    def end_sums_spy(*args):
        sums_df = end_sums(*args)
        max_row_counts.append(
            sums_df.groupBy("vid").count().agg({"count": "max"}).first()[0]
        )
        return sums_df

    monkeypatch.setattr("kith.operators.graph.end_sums", end_sums_spy)
    return max_row_counts


def test_large_labelled_graph_aggregates_one_row_per_vertex(
    spark, monkeypatch, tmp_path
):
    edges = [*graph_with_hubs(), (-(2**63), 2**63 - 1, None), (3, 3, 2), (3, 3, 2)]
    make_edges_df(spark, edges).repartition(3).write.parquet(
        f"{tmp_path}/graph_edges.parquet"
    )
    states = [(0, 7, 4), (1, None, None), (999, 7, 2)]
    labels = create_small_dataframe(
        spark, states, "vid bigint, community bigint, weight_in bigint"
    )
    labels.write.parquet(f"{tmp_path}/vertex_states.parquet")
    expected_df = read_labelled_graph(spark, str(tmp_path)).vertices
    max_row_counts = track_max_rows_per_vertex(monkeypatch)
    with override_partition_rows(spark):
        actual_df = read_labelled_graph(spark, str(tmp_path)).vertices
    assert_rows(actual_df, collect_rows(expected_df))
    assert (actual_df.dtypes, max_row_counts) == (expected_df.dtypes, [1])


def test_null_and_overflow_handling_matches_small_graph_plan(spark):
    edges = make_edges_df(
        spark, [(1, 2, 2**61 + 1), (1, 2, -3), (2, 3, None), (None, 3, 5)]
    )
    with override_partition_rows(spark, 3):
        assert_rows(
            build_vertex_table(edges, edge_count=4),
            collect_rows(build_vertex_table(edges)),
        )
        with pytest.raises(InputError):
            Graph.from_edges(edges, edge_count=4)
        with pytest.raises(ArithmeticException):
            build_vertex_table(
                make_edges_df(spark, [(1, 2, 2**62)] * 4), edge_count=4
            ).collect()
