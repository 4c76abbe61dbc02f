"""Tests for cluster requirements: skew handling, short query plans and shared scratch storage."""

import random
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kith.operators.adjacency import (
    STATIC_PLAN_SETTINGS,
    BroadcastAdjacency,
    SlicedAdjacency,
    lay_out,
)
from kith.operators.edges import arcs, keep_top_edges
from kith.operators.graph import Graph
from kith.operators.joins import lookup
from kith.operators.move_rule import MoveRule, neighborhoods
from kith.operators.moves import Direction
from kith.plans import sliced_cycles
from kith.plans.local_moving import optimize_level
from kith.plans.stopping import StopRule
from kith.runtime.scratch import (
    release_scratch,
    materialize,
    materialize_result,
    scratch_scope,
)
from kith.runtime.settings import BROADCAST_BYTES, PARTITION_ROWS, overridden
from tests.brute_force import Level
from tests.helpers import assert_rows, make_edges_df, get_executed_plan, collect_rows

RING = 6000


@pytest.fixture(scope="module")
def wheel(spark):
    """Build a wheel graph whose hub, vertex -1, is an endpoint of half of all edges."""
    src_expr = f"explode(array(-1, (id + 1) % {RING})) AS src"
    edges = spark.range(RING, numPartitions=8).selectExpr(
        src_expr, "id AS dst", "1L AS w"
    )
    return Graph.from_edges(edges)


def largest_task_share(rows):
    counts = [
        count for _, count in collect_rows(rows.groupBy(F.spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("limits", "layout"),
    [
        ({}, BroadcastAdjacency),
        ({BROADCAST_BYTES: "100000"}, SlicedAdjacency),
        ({PARTITION_ROWS: "8000"}, SlicedAdjacency),
    ],
    ids=["small", "too many vertices", "too large a hub"],
)
def test_layout_is_selected_by_graph_size(spark, wheel, limits, layout):
    with overridden(spark, limits), lay_out(arcs(wheel.edges), wheel, 2) as adjacency:
        assert isinstance(adjacency, layout)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.usefixtures("without_broadcasts")
def test_hub_arcs_are_split_across_tasks(spark, wheel):
    task_shares = []

    def count_arcs(arcs_df):
        task_shares.append(largest_task_share(arcs_df))
        return arcs_df.groupBy("vid").count()

    with (
        overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        lay_out(arcs(wheel.edges), wheel, 2, partitions=16) as adjacency,
    ):
        arc_counts = collect_rows(
            adjacency.step(wheel.vertices.select("vid", "community"), count_arcs)
        )
        task_shares += map(largest_task_share, adjacency._cached)
    assert dict(arc_counts) == {-1: RING} | dict.fromkeys(range(RING), 3)
    assert max(task_shares) < 2 / 16


def test_broadcast_layout_cycle_does_not_shuffle_arcs(wheel):
    state = wheel.vertices.selectExpr("vid", "community", "s_in AS s_tot")
    with lay_out(
        neighborhoods(wheel.edges, wheel.vertices), wheel, 3, partitions=4
    ) as adjacency:
        next_state = adjacency.step(
            state, MoveRule(wheel.m, wheel.factors).move(Direction.LOWER)
        )
        plan_above_cache_scan = get_executed_plan(next_state).split(
            "InMemoryTableScan"
        )[0]
        assert "Exchange" not in plan_above_cache_scan
        assert get_executed_plan(adjacency.settle(next_state)).strip().count("\n") == 0


@pytest.mark.usefixtures("without_broadcasts")
def test_pinned_step_shuffles_only_partial_aggregates_for_hubs(spark, wheel):
    def count_arcs(arcs_df):
        return arcs_df.groupBy("vid").count()

    with (
        lay_out(arcs(wheel.edges), wheel, 2, partitions=4) as adjacency,
        adjacency.pinned(wheel.vertices.select("vid", "community")) as step,
        overridden(spark, STATIC_PLAN_SETTINGS),
    ):
        child_plans = step(count_arcs)._jdf.queryExecution().executedPlan().children()
        non_hub_plan, hub_plan = (
            child_plans.apply(n).toString().split("InMemory")[0] for n in (0, 1)
        )
        assert dict(collect_rows(step(count_arcs))) == {-1: RING} | dict.fromkeys(
            range(RING), 3
        )
    assert "Exchange" not in non_hub_plan
    assert "partial_count" in hub_plan.split("Exchange")[1]


def test_cycle_results_match_before_during_and_after_patch(spark, monkeypatch):
    rng = random.Random(3)
    edges = [
        (rng.randrange(90), rng.randrange(90), rng.randint(-1, 4)) for _ in range(260)
    ]
    edges += [(0, n, 1) for n in range(1, 60)]
    graph = Graph.from_edges(make_edges_df(spark, edges))
    pin_calls = []
    original_pinned = SlicedAdjacency.pinned
    monkeypatch.setattr(
        SlicedAdjacency,
        "pinned",
        lambda *args: pin_calls.append(1) or original_pinned(*args),
    )
    # Pin too early so the patch exceeds its size limit, forcing a merge and another pin.
    monkeypatch.setattr(sliced_cycles, "_CYCLES_PER_PATCH", 0.1)
    with overridden(spark, {BROADCAST_BYTES: "0", PARTITION_ROWS: "60"}):
        result = optimize_level(graph, StopRule(0, 3), partitions=2)
    assert len(pin_calls) > 1
    assert_rows(result.vertices, Level(edges).run(0, 3).records())
    assert result.cycles == optimize_level(graph, StopRule(0, 3)).cycles


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_uses_skew_join_even_when_grouped_by_join_key(spark, wheel):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    joined = lookup(wheel.edges, wheel.vertices.selectExpr("vid AS src", "s_in"), "src")
    with overridden(spark, skew_settings):
        assert "skew=true" in get_executed_plan(
            joined.groupBy("src").sum("dst", "s_in")
        )


def test_hub_edges_are_ranked_before_shuffle(wheel):
    plan = get_executed_plan(keep_top_edges(wheel.edges))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_level_recovers_from_losing_all_cached_blocks(spark, broadcast_bytes):
    class CacheEvictingStopRule(StopRule):
        def fires(self, pair_moves):
            jsc = spark.sparkContext._jsc
            assert jsc.getPersistentRDDs()
            for rdd_id in jsc.getPersistentRDDs():
                jsc.env().blockManager().master().removeRdd(rdd_id, True)
            return super().fires(pair_moves)

    edges = [(0, n, 1) for n in range(1, 9)] + [(n, n + 1, n) for n in range(1, 8)]
    with overridden(spark, {BROADCAST_BYTES: broadcast_bytes}):
        result = optimize_level(
            Graph.from_edges(make_edges_df(spark, edges)), CacheEvictingStopRule()
        )
    assert_rows(result.vertices, Level(edges).run().records())


def test_scratch_scope_uses_shared_storage_and_deletes_only_its_scratch_tables(
    spark, tmp_path
):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        named_df = materialize(spark.range(3), str(tmp_path / "named"))
        release_scratch(named_df)
        scratch_dir = Path(
            urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        ).parent
        assert scratch_dir.exists()
        assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))

    deadline = time.monotonic() + 30
    while scratch_dir.exists() and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not scratch_dir.exists()
    assert unscoped_df.count() == named_df.count() == 3


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    scratch_dirs = []

    def run_job():
        intermediate_df = materialize(spark.range(3))
        scratch_dirs.append(Path(urlparse(intermediate_df.inputFiles()[0]).path).parent)
        return intermediate_df.selectExpr("id + 1 AS id")

    result = materialize_result(run_job)
    deadline = time.monotonic() + 30
    while scratch_dirs[0].exists() and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not scratch_dirs[0].exists()
    assert_rows(result, [(1,), (2,), (3,)])
