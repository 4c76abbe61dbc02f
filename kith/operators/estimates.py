"""Approximate graph statistics that use sketches and sampling to reduce cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import sum_or_zero
from kith.operators.edges import arcs, endpoints
from kith.operators.graph import Graph
from kith.operators.labels import (
    community_totals,
    with_community,
    with_endpoint_communities,
)


def _approx_count_distinct(column: Column | str, precision: int) -> Column:
    """Return a HyperLogLog count with a standard error of about ``2 ** (-precision / 2)``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision))


def estimate_graph_counts(
    edges: DataFrame, labels: DataFrame, precision: int = 16
) -> DataFrame:
    """Estimate distinct endpoint, directed pair and community counts without shuffling edges."""
    pair_count = edges.agg(
        _approx_count_distinct(F.xxhash64("src", "dst"), precision)
    ).scalar()
    counts = with_community(endpoints(edges), labels).agg(
        F.count("*").alias("vertices"),
        _approx_count_distinct("community", precision).alias("communities"),
    )
    return counts.select("vertices", pair_count.alias("edges"), "communities")


def estimate_community_reach(
    edges: DataFrame, labels: DataFrame, precision: int = 12
) -> DataFrame:
    """Estimate each community's distinct external neighbour count with a bounded-size sketch."""
    cut_edges = with_endpoint_communities(edges, labels).filter(
        "src_community != dst_community"
    )
    return (
        arcs(cut_edges)
        .groupBy("community")
        .agg(_approx_count_distinct("nbr", precision).alias("reach"))
    )


def estimate_degree_quantiles(
    edges: DataFrame,
    per_mille: Sequence[int] = (100, 250, 500, 750, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of the weighted degree, with a rank error of at most ``1 / accuracy``."""
    degrees = arcs(edges).groupBy("vid").agg(F.sum("w").alias("degree"))
    quantiles = F.percentile_approx(
        "degree", [rank / 1000 for rank in per_mille], accuracy
    )
    quantile_arrays = degrees.agg(
        F.lit(list(per_mille)).alias("per_mille"), quantiles.alias("degree")
    )
    return quantile_arrays.select(F.inline(F.arrays_zip("per_mille", "degree")))


def find_heavy_hitters(edges: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the vertices that account for at least ``1 / inverse_support`` of all edge endpoints.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan
    counts the candidates and groups all other vertices under one key, keeping the shuffle small.
    """
    endpoint_ids = edges.select(F.explode(F.array("src", "dst")).alias("vid"))
    sketch = endpoint_ids.freqItems(["vid"], support=1 / (2 * inverse_support))
    candidates = sketch.select(F.explode("vid_freqItems").alias("suspect"))
    counts = (
        endpoint_ids.join(F.broadcast(candidates), F.expr("vid = suspect"), "left")
        .groupBy(F.expr("suspect AS vid"))
        .agg(F.count("*").alias("occurrences"))
    )
    return (
        counts.withColumn("ends", F.expr("sum(occurrences) OVER ()"))
        .filter(
            F.col("vid").isNotNull()
            & (F.col("occurrences") * inverse_support >= F.col("ends"))
        )
        .drop("ends")
    )


def sampled_modularity(
    edges: DataFrame, labels: DataFrame, draws: int = 50_000
) -> DataFrame:
    """Estimate standard modularity by labelling a sample of up to roughly ``draws`` edges.

    Community totals are exact. Intra-community weight is estimated from rows sampled during the
    scan with probability proportional to their weight (Horvitz and Thompson, 1952). High-weight
    edges are always included and add no variance, and unsampled rows are not shuffled. Sampling
    uses a row hash to be deterministic, so duplicate rows are sampled together and each counts
    towards ``sampled_rows``.
    """
    graph = Graph.from_edges(edges, labels.select("vid", "community"))
    graph.require_positive_weight()

    probability = F.least(F.abs("w") * (2 * draws / graph.magnitude), F.lit(1.0))
    uniform = F.shiftrightunsigned(F.xxhash64("src", "dst", "w"), 11) / 2.0**53
    sample = with_endpoint_communities(
        edges.filter(uniform < probability), graph.vertices
    )

    inner_weight = sum_or_zero(
        F.when(F.expr("src_community = dst_community"), F.col("w") / probability)
    )
    expected_fraction = community_totals(graph.vertices).agg(
        F.sum(F.pow(F.col("s_tot") / graph.m, 2))
    )
    return sample.agg(
        inner_weight.alias("inner"), F.count("*").alias("sampled_rows")
    ).select(
        (2 * F.col("inner") / graph.m - expected_fraction.scalar()).alias("q_estimate"),
        "sampled_rows",
    )
