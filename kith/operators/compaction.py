"""Collapse each community into a single vertex, preserving graph weight and modularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.edges import arcs, neighbor_pairs
from kith.operators.graph import (
    RECORD_COLUMNS,
    build_initial_records,
    build_vertex_table,
)
from kith.operators.joins import lookup
from kith.operators.labels import to_community_edges, community_totals
from kith.runtime.scratch import materialize
from kith.runtime.settings import limit_task_size


def collapse_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one edge, with ``src < dst``, for each pair of adjacent communities."""
    return neighbor_pairs(to_community_edges(edges, labels))


def collapse_vertices(
    vertices: DataFrame, collapsed_edges: DataFrame, edge_count: int = 0
) -> DataFrame:
    """Return one vertex per community, labelled as a singleton, with its ``members`` count.

    The internal weight is the community total minus the weight of its collapsed edges, which
    avoids rescanning the original edges. ``edge_count`` is the number of collapsed edges.
    """
    totals = community_totals(vertices).select(
        F.col("community").alias("vid"), "s_tot", "members"
    )
    collapsed = build_vertex_table(collapsed_edges, totals, edge_count)
    return collapsed.withColumn("weight_in", F.col("s_tot") - F.col("s_in")).drop(
        "s_tot"
    )


def write_collapsed(
    edges: DataFrame, vertices: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write the collapsed graph as the tables ``edges`` and ``vertices``, and return both.

    The tables can be used as input to community detection.
    """
    with limit_task_size(edges.sparkSession, 2 * edges.count()):
        collapsed_edges = materialize(
            collapse_edges(edges, vertices), f"{folder}/edges"
        )
        records = build_initial_records(collapse_vertices(vertices, collapsed_edges))
        collapsed_vertices = materialize(
            records.select(*RECORD_COLUMNS, "members"), f"{folder}/vertices"
        )
    return collapsed_edges, collapsed_vertices


def label_leaves(edges: DataFrame) -> DataFrame:
    """Label each leaf with its only neighbour's id and every other vertex with its own id.

    A vertex with a self-loop is not a leaf. Two adjacent leaves both get the smaller id.
    """
    sole_neighbor = F.when(F.min("nbr") == F.max("nbr"), F.min("nbr")).alias("stem")
    with limit_task_size(edges.sparkSession, 2 * edges.count()):
        vertices = materialize(
            arcs(edges).groupBy("vid").agg(F.sum("w").alias("s_in"), sole_neighbor)
        )
    leaves = vertices.filter("stem IS NOT NULL").selectExpr(
        "vid AS stem", "true AS stem_is_leaf"
    )
    keeps_own_label = F.col("stem_is_leaf") & (F.col("vid") < F.col("stem"))
    with_targets = vertices.withColumn("stem", F.coalesce("stem", "vid"))
    return lookup(with_targets, leaves, "stem", "left").select(
        "vid",
        F.when(keeps_own_label, F.col("vid"))
        .otherwise(F.col("stem"))
        .alias("community"),
        F.lit(0).cast("bigint").alias("weight_in"),
        "s_in",
    )
