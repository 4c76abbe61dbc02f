"""Partition a graph into balanced shards that co-locate communities to keep the edge cut small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.errors import InputError
from kith.functions.measures import sum_or_zero
from kith.operators.edges import arcs, positive_pairs
from kith.operators.joins import lookup_endpoints
from kith.operators.ranking import with_global_index
from kith.plans.detection import Hierarchy
from kith.runtime.scratch import materialize


def assign_shards(hierarchy: Hierarchy, num_shards: int) -> DataFrame:
    """Assign each input ``vid`` a ``shard`` and sum its cross-shard edge weight as ``cut_weight``.

    Vertices are sorted by their labels from the top level down, so every community at every level
    is contiguous, and then split into equal ranges. Each boundary splits at most one community per
    level, and shard sizes differ by at most one. Only positive-weight pairs count towards the cut.
    """
    if num_shards < 1:
        raise InputError(f"there must be at least one shard, not {num_shards}")
    base_level = hierarchy.levels[0]
    paths = hierarchy.memberships().select("vid", F.reverse("path").alias("from_top"))
    shard_expr = f"int(place * {num_shards} DIV {base_level.stats.vertices}) AS shard"
    assignments = materialize(
        with_global_index(paths, ["from_top", "vid"], "place").selectExpr(
            "vid", shard_expr
        )
    )

    cut_edges = lookup_endpoints(positive_pairs(base_level.edges), assignments).filter(
        "src_shard != dst_shard"
    )
    return (
        assignments.unionByName(
            arcs(cut_edges).select("vid", "shard", "w"), allowMissingColumns=True
        )
        .groupBy("vid", "shard")
        .agg(sum_or_zero("w").alias("cut_weight"))
    )


def write_shards(edges: DataFrame, assignments: DataFrame, folder: str) -> DataFrame:
    """Write ``vertices`` and ``edges`` as Parquet partitioned by shard, and return the vertices.

    A cross-shard edge is written to both shards, with ``src_shard`` and ``dst_shard``, so that each
    shard can be read independently.
    """

    def write_table(df: DataFrame, name: str) -> DataFrame:
        df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            f"{folder}/{name}"
        )
        saved_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
        return saved_df.select(*df.columns)

    vertices = write_table(assignments, "vertices")
    endpoint_shards = F.explode(F.array_distinct(F.array("src_shard", "dst_shard")))
    edges_with_shards = lookup_endpoints(edges, vertices.select("vid", "shard"))
    write_table(edges_with_shards.withColumn("shard", endpoint_shards), "edges")
    return vertices
