"""Tests that every query on empty tables succeeds or reports that modularity is undefined."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kith import Graph
from kith.errors import GraphWeightError, InputError
from kith.queries import catalog
from tests.helpers import make_edges_df

QUERIES_REQUIRING_WEIGHT = {
    "balanced_shards",
    "best_community",
    "community_detection_resume",
    "community_levels",
    "community_merge_gains",
    "community_quality",
    "connected_community_detection",
    "cycle_trace",
    "delta_q",
    "eager_community_levels",
    "flatten_levels",
    "hub_free_communities",
    "incremental_communities",
    "level_edges",
    "level_stats",
    "local_moving",
    "modularity",
    "move_cycle_high",
    "move_cycle_low",
    "move_cycle_pair",
    "named_community_detection",
    "refined_communities",
    "sampled_modularity",
    "stable_cores",
    "stop_rule_sweep",
    "supplier_part_communities",
    "vertex_modularity",
    "warm_start_moving",
}
SINGLE_ROW_QUERIES = {"approx_graph_counts", "graph_summary", "labelling_agreement"}


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_WEIGHT))
def test_modularity_requires_positive_graph_weight(spark, empty_dir, name):
    with pytest.raises(GraphWeightError, match="must be positive, but it is 0"):
        catalog()[name](spark, empty_dir)


@pytest.mark.parametrize("name", sorted(catalog().keys() - QUERIES_REQUIRING_WEIGHT))
def test_other_queries_succeed_on_empty_tables(spark, empty_dir, name):
    assert len(catalog()[name](spark, empty_dir).collect()) == (
        name in SINGLE_ROW_QUERIES
    )


def test_rejects_null_endpoint(spark):
    with pytest.raises(InputError, match="null endpoint"):
        Graph.from_edges(make_edges_df(spark, [(1, 2, 1), (1, None, 1)]))
