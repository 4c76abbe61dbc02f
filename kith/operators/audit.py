"""Consistency checks and quality metrics for saved levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import plain_modularity, sum_or_zero
from kith.operators.edges import arcs
from kith.operators.joins import lookup


def audit_levels(
    records: DataFrame, edges: DataFrame, bad_lines: DataFrame
) -> DataFrame:
    """Count the saved rows and the inconsistencies in each ``level``.

    ``wrong_degrees`` counts vertices whose ``s_in`` differs from the sum of their edge weights,
    ``wrong_totals`` counts those whose ``s_tot`` differs from their community's weight, and
    ``missing_vertices`` counts endpoints without a record. Identical edges are deduplicated.
    """
    k = F.col("weight_in") + F.col("s_in")
    totals = records.groupBy("level", "community").agg(F.sum(k).alias("true_s_tot"))
    degrees = (
        arcs(edges.select("level", "src", "dst", "w").distinct())
        .groupBy("level", "vid")
        .agg(F.sum("w").alias("true_s_in"), F.count("*").alias("edge_ends"))
    )
    joined = lookup(records, totals, ["level", "community"]).join(
        degrees, ["level", "vid"], "full"
    )
    bad_line_flags = bad_lines.selectExpr("level", "true AS bad_line")
    return (
        joined.unionByName(bad_line_flags, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            F.count("bad_line").alias("bad_lines"),
            F.count("community").alias("vertices"),
            F.expr("coalesce(sum(edge_ends), 0) DIV 2 AS edges"),
            sum_or_zero(k).alias("graph_weight"),
            F.expr("count_if(s_in != coalesce(true_s_in, 0)) AS wrong_degrees"),
            F.expr("count_if(s_tot != true_s_tot) AS wrong_totals"),
            F.expr(
                "count_if(vid IS NOT NULL AND community IS NULL) AS missing_vertices"
            ),
        )
    )


def score_levels(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``graph_weight``, ``communities`` and standard modularity ``q_full`` per level.

    Identical edges are deduplicated, and an edge counts as intra-community only if both endpoints
    have a record. ``q_full`` is null unless the graph weight is positive.
    """
    labelled_edges = edges.select("level", "src", "dst", "w").distinct()
    for endpoint in ("src", "dst"):
        labels = records.selectExpr(
            "level", f"vid AS {endpoint}", f"community AS {endpoint}_community"
        )
        labelled_edges = lookup(labelled_edges, labels, ["level", endpoint])
    internal_weights = labelled_edges.filter(
        "src_community = dst_community"
    ).selectExpr("level", "src_community AS community", "0L AS total", "2 * w AS inner")
    return (
        records.selectExpr(
            "level", "community", "weight_in + s_in AS total", "weight_in AS inner"
        )
        .unionByName(internal_weights)
        .groupBy("level", "community")
        .agg(F.sum("total").alias("total"), F.sum("inner").alias("inner"))
        .groupBy("level")
        .agg(
            F.sum("total").alias("graph_weight"),
            F.count("*").alias("communities"),
            plain_modularity(F.col("inner"), F.col("total")).alias("q_full"),
        )
    )
