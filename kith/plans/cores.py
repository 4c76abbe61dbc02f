"""The k-core of a graph, computed by iteratively peeling vertices with too few neighbours.

Each iteration processes only the arcs of newly removed vertices, and tracks counts only for the
vertices those arcs reach. Every arc stores its target's degree, so the state of the rest of the
graph, which may be a very large core, is neither read nor shuffled. Once enough of the graph has
been removed, the remaining arcs are compacted and the counts are reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import sum_or_zero
from kith.operators.edges import arcs, endpoints, neighbor_pairs
from kith.operators.joins import lookup, lookup_endpoints
from kith.runtime.scratch import release_scratch, materialize, materialize_with_metrics
from kith.runtime.settings import limit_task_size, fits_broadcast

_COMPACTION_THRESHOLD = 0.25


def find_k_core(edges: DataFrame, min_neighbors: int = 5) -> DataFrame:
    """Find the largest subgraph in which every vertex has at least ``min_neighbors`` neighbours.

    Returns each endpoint with an ``in_core`` flag and its number of ``core_neighbors``.
    """
    with limit_task_size(edges.sparkSession, 2 * edges.count()):
        return _peel(edges, min_neighbors)


def _peel(edges: DataFrame, min_neighbors: int) -> DataFrame:
    pairs = materialize(neighbor_pairs(edges).select("src", "dst"))
    active_pairs, converged = pairs.select("*"), False
    while not converged:
        members, converged = _peel_until_sparse(active_pairs, min_neighbors)
        if not converged:
            previous_pairs = active_pairs
            active_pairs = materialize(
                lookup_endpoints(active_pairs, members, "left_semi")
            )
            release_scratch(previous_pairs, members)

    arcs_to_core = lookup(
        arcs(pairs), members.withColumnRenamed("vid", "nbr"), "nbr", "left_semi"
    )
    core = materialize(
        arcs_to_core.unionByName(endpoints(edges), allowMissingColumns=True)
        .groupBy("vid")
        .agg(
            (F.count("nbr") >= min_neighbors).alias("in_core"),
            F.count("nbr").alias("core_neighbors"),
        )
    )
    release_scratch(pairs, active_pairs, members)
    return core


def core_edges(edges: DataFrame, core: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the core computed by :func:`find_k_core`."""
    return lookup_endpoints(edges, core.filter("in_core").select("vid"), "left_semi")


def _peel_until_sparse(pairs: DataFrame, min_neighbors: int) -> tuple[DataFrame, bool]:
    """Peel until convergence or until the share of removed arcs exceeds the compaction threshold.

    Returns the remaining vertices and whether peeling converged.
    """
    degrees, initial_metrics = materialize_with_metrics(
        arcs(pairs).groupBy("vid").agg(F.count("*").alias("degree")),
        arcs=sum_or_zero("degree"),
        leaving=F.count_if(F.col("degree") < min_neighbors),
    )
    outward = materialize(
        lookup(arcs(pairs), degrees.withColumnRenamed("vid", "nbr"), "nbr")
    )

    low_degree = degrees.filter(F.col("degree") < min_neighbors)
    touched = low_degree.selectExpr("vid", "degree", "0L AS lost", "true AS leaving")
    metrics = {"leaving": initial_metrics["leaving"], "dead_arcs": 0}
    while (
        metrics["leaving"]
        and metrics["dead_arcs"] <= _COMPACTION_THRESHOLD * initial_metrics["arcs"]
    ):
        previous_touched = touched
        touched, metrics = materialize_with_metrics(
            _wave(outward, touched, metrics["leaving"], min_neighbors),
            leaving=F.count_if("leaving"),
            dead_arcs=sum_or_zero("lost"),
        )
        release_scratch(previous_touched)

    removed = touched.filter(F.col("degree") - F.col("lost") < min_neighbors)
    members = materialize(degrees.join(removed, "vid", "left_anti").select("vid"))
    release_scratch(degrees, outward, touched)
    return members, not metrics["leaving"]


def _wave(
    outward: DataFrame, touched: DataFrame, leaving: int, min_neighbors: int
) -> DataFrame:
    """Update each vertex's ``lost`` neighbour count, and flag the next frontier as ``leaving``."""
    frontier = touched.filter("leaving").select("vid")
    if fits_broadcast(outward.sparkSession, leaving, columns=1):
        frontier = F.broadcast(frontier)
    decrements = lookup(outward, frontier, "vid", "left_semi").selectExpr(
        "nbr AS vid", "degree", "0L AS lost", "1L AS just_lost"
    )
    old_degree = F.col("degree") - F.sum("lost")
    new_degree = old_degree - F.sum("just_lost")
    return (
        decrements.unionByName(
            touched.selectExpr("vid", "degree", "lost", "0L AS just_lost")
        )
        .groupBy("vid", "degree")
        .agg(
            (F.col("degree") - new_degree).alias("lost"),
            ((old_degree >= min_neighbors) & (new_degree < min_neighbors)).alias(
                "leaving"
            ),
        )
    )
