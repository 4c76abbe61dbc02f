"""Community detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators.changes import additions
from kith.operators.hierarchy import union_levels
from kith.operators.labels import fill_missing_labels
from kith.operators.vertex_ids import clean_text_keys, merge_keyed
from kith.plans import convergence, separate_runs, variants
from kith.plans.detection import (
    DetectionSettings,
    Hierarchy,
    detect_communities,
    detect_levels,
)
from kith.plans.expansion import expand_groups
from kith.plans.local_moving import optimize_level
from kith.plans.overlap import detect_overlapping
from kith.plans.propagation import propagate_labels
from kith.plans.shards import assign_shards, write_shards
from kith.runtime.scratch import materialize, new_output_folder
from kith.sources import level_text
from kith.sources.level_store import Level
from kith.sources.membership_store import MembershipStore
from kith.sources.tables import (
    read_edges,
    read_graph,
    read_labelled_graph,
    read_labels,
    read_table,
)

_TRADE_VERTEX_TYPES = ("supplier", "part")


def local_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one level of local moving from singleton communities and report the iteration count."""
    result = optimize_level(read_graph(spark, data_dir))
    iteration_count = F.lit(len(result.cycles)).alias("cycles")
    return result.vertices.select(
        "vid", "community", "s_tot", "modified", iteration_count
    )


def cycle_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the move count, community count and modularity after each iteration of one level."""
    return convergence.trace_cycles(read_graph(spark, data_dir))


def stop_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost and quality of one level under each stopping rule in ``run_configs``."""
    graph = read_graph(spark, data_dir)
    return convergence.compare_stop_rules(
        graph, read_table(spark, data_dir, "run_configs")
    )


def warm_start_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one level of local moving, warm-started from the input labels."""
    refined_vertices = variants.improve_labelling(read_labelled_graph(spark, data_dir))
    return refined_vertices.select("vid", "start_community", "community", "s_tot")


def incremental_communities(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the input labels from ``edge_changes`` and publish the changed ones."""
    labels = read_labels(spark, data_dir)
    folder = folder or new_output_folder(spark, "incremental_communities")
    store = MembershipStore(spark, folder)
    store.publish("start", fill_missing_labels(labels))
    changes = read_table(spark, data_dir, "edge_changes")
    updated_labels = variants.refresh_after_changes(
        read_edges(spark, data_dir), changes, labels
    )
    store.publish("refresh", updated_labels)
    return updated_labels


def hub_free_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one level of local moving, excluding hubs with more than 100 neighbours."""
    return variants.detect_without_hubs(read_edges(spark, data_dir))


def stable_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vertices that still share a community when the id order is reversed."""
    return variants.find_stable_cores(read_edges(spark, data_dir))


def subcommunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subcommunities within each input community."""
    edges = read_edges(spark, data_dir)
    labels = read_labels(spark, data_dir)
    return separate_runs.find_subcommunities(edges, labels)


def weekly_communities(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect communities in each week's new edges and write them partitioned by week."""
    added_edges = additions(read_table(spark, data_dir, "edge_changes"))
    memberships = separate_runs.communities_by_week(added_edges)
    folder = folder or new_output_folder(spark, "weekly_communities")
    separate_runs.weekly_writer(memberships).parquet(folder)
    return (
        spark.read.schema(memberships.schema)
        .parquet(folder)
        .select(*memberships.columns)
    )


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of label propagation as a cheap baseline or warm start."""
    return propagate_labels(read_edges(spark, data_dir))


def group_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each seed group in ``group_members`` into a well-separated local community."""
    return expand_groups(
        read_edges(spark, data_dir), read_table(spark, data_dir, "group_members")
    )


def community_levels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all levels, write their vertex and edge tables, and return the vertex records."""
    folder = folder or new_output_folder(spark, "community_levels")
    return detect_communities(read_edges(spark, data_dir), folder).vertices()


def eager_community_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all levels, using only edge weight in the first iteration after each coarsening."""
    settings = DetectionSettings(zero_totals_after_collapse=True)
    return detect_communities(read_edges(spark, data_dir), settings=settings).vertices()


def level_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all levels, write the text reports after each, and return per-level statistics."""
    folder = folder or new_output_folder(spark, "level_stats")
    levels: list[Level] = []
    for level in detect_levels(read_edges(spark, data_dir)):
        levels.append(level)
        level_text.write_reports(levels, folder)
    return Hierarchy(levels).stats().drop("edges")


def level_edges(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all levels, write each level's edges as text, and return the lines written."""
    folder = folder or new_output_folder(spark, "level_edges")
    return union_levels(
        [
            level_text.write_edge_lines(level.edges, folder, level.number)
            for level in detect_levels(read_edges(spark, data_dir))
        ]
    )


def flatten_levels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all levels and write each vertex's per-level, final and best community assignments."""
    memberships = detect_communities(read_edges(spark, data_dir)).memberships()
    folder = folder or new_output_folder(spark, "flatten_levels")
    return materialize(memberships, folder)


def community_detection_resume(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stop detection once level 0 is saved, then resume using only the checkpoint in ``folder``."""
    folder = folder or new_output_folder(spark, "community_detection_resume")
    next(detect_levels(read_edges(spark, data_dir), folder, resume=True))
    hierarchy = detect_communities(read_edges(spark, data_dir), folder, resume=True)
    return union_levels(
        [
            level.vertices.drop("modified").withColumn(
                "restored", F.lit(level.restored)
            )
            for level in hierarchy.levels
        ]
    )


def connected_community_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run multi-level detection, guaranteeing that every community is connected."""
    return variants.detect_connected(read_edges(spark, data_dir))


def refined_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run multi-level detection, then refine with single-vertex moves to improve modularity."""
    return variants.detect_refined(read_edges(spark, data_dir))


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities that may overlap at vertices whose neighbours form separate clusters."""
    return detect_overlapping(read_edges(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 32, folder: str | None = None
) -> DataFrame:
    """Partition the graph into balanced shards that co-locate communities, and write each shard."""
    hierarchy = detect_communities(read_edges(spark, data_dir))
    folder = folder or new_output_folder(spark, "balanced_shards")
    return write_shards(
        hierarchy.levels[0].edges, assign_shards(hierarchy, shards), folder
    )


def named_community_detection(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect communities in ``named_edges`` by string key; quarantine rows missing either key."""
    valid_edges, invalid_edges = clean_text_keys(
        read_table(spark, data_dir, "named_edges")
    )
    folder = folder or new_output_folder(spark, "named_community_detection")
    invalid_edges.write.parquet(f"{folder}/quarantine")
    return variants.detect_by_key(materialize(merge_keyed(valid_edges)))


def supplier_part_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the bipartite supplier-part graph (one edge per ``lineitem`` row)."""
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .select("l_suppkey", "l_partkey")
        .dropna()
    )
    vertex_types = F.lit(list(_TRADE_VERTEX_TYPES))
    return variants.detect_two_sided(line_items.toDF("src", "dst")).select(
        vertex_types[F.col("vertex_key.side")].alias("kind"),
        F.col("vertex_key.key").alias("member_key"),
        vertex_types[F.col("community_key.side")].alias("community_kind"),
        F.col("community_key.key").alias("community_key"),
    )
