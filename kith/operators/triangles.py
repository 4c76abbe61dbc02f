"""Triangle counting, a measure of cohesion that is independent of modularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import pair_density, sum_or_zero
from kith.operators.edges import arcs, orient_by_degree, to_undirected
from kith.operators.joins import lookup
from kith.operators.labels import with_community
from kith.runtime.scratch import materialize


def count_triangles(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each endpoint's ``triangles``, intra-community triangles and clustering coefficient.

    Each adjacency list holds only higher-degree neighbours, at most ``sqrt(2 * edges)`` of them
    even for a hub. Intersecting the lists at both endpoints of each oriented arc then finds every
    triangle exactly once (Schank and Wagner, 2005).
    """
    pairs = materialize(to_undirected(edges).select("src", "dst"))
    degrees = (
        arcs(pairs).groupBy("vid").agg(F.expr("count_if(vid != nbr) AS neighbors"))
    )
    vertices = materialize(with_community(degrees, labels))

    inner_nbr = F.when(F.expr("community = nbr_community"), F.col("nbr"))
    adjacency = materialize(
        orient_by_degree(pairs, vertices)
        .groupBy("vid")
        .agg(
            F.collect_list("nbr").alias("higher"),
            F.collect_list(inner_nbr).alias("inner"),
        )
    )
    candidate_arcs = adjacency.filter("size(higher) > 1").withColumn(
        "nbr", F.explode("higher")
    )
    triangles = lookup(
        candidate_arcs, adjacency.toDF("nbr", "nbr_higher", "nbr_inner"), "nbr"
    ).select(
        "vid",
        "nbr",
        F.array_intersect("inner", "nbr_inner").alias("inner_tips"),
        F.explode(F.array_intersect("higher", "nbr_higher")).alias("tip"),
    )
    triangle_vertices = triangles.select(
        F.array_contains("inner_tips", F.col("tip")).alias("is_inner"),
        F.explode(F.array("vid", "nbr", "tip")).alias("vid"),
    )
    return (
        triangle_vertices.unionByName(vertices, allowMissingColumns=True)
        .groupBy("vid")
        .agg(
            F.max("community").alias("community"),
            F.count("is_inner").alias("triangles"),
            F.count_if("is_inner").alias("inner_triangles"),
            pair_density(F.count("is_inner"), sum_or_zero("neighbors")).alias(
                "clustering"
            ),
        )
    )
