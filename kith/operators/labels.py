"""Join community labels and totals onto vertices and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.joins import lookup, lookup_endpoints


def fill_missing_labels(labels: DataFrame) -> DataFrame:
    """Return ``vid, community``, replacing a null community with the vertex id."""
    return labels.select("vid", F.coalesce("community", "vid").alias("community"))


def with_community(
    df: DataFrame,
    labels: DataFrame,
    vertex_column: str = "vid",
    output_column: str = "community",
) -> DataFrame:
    """Add the community of the vertex in ``vertex_column`` as ``output_column``."""
    label_lookup = labels.select(
        F.col("vid").alias(vertex_column), F.col("community").alias(output_column)
    )
    return lookup(df, label_lookup, vertex_column, "left").withColumn(
        output_column, F.coalesce(output_column, vertex_column)
    )


def with_endpoint_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_community`` and ``dst_community`` to each edge."""
    return lookup_endpoints(
        edges, labels.select("vid", "community"), "left"
    ).withColumns(
        {
            f"{endpoint}_community": F.coalesce(f"{endpoint}_community", endpoint)
            for endpoint in ("src", "dst")
        }
    )


def inner_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the intra-community edges with their ``community``."""
    internal_edges = with_endpoint_communities(edges, labels).filter(
        "src_community = dst_community"
    )
    return internal_edges.selectExpr(*edges.columns, "src_community AS community")


def to_community_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their communities."""
    labelled_edges = with_endpoint_communities(edges, labels).drop("src", "dst")
    return labelled_edges.withColumnsRenamed(
        {"src_community": "src", "dst_community": "dst"}
    )


def community_sizes(labels: DataFrame) -> DataFrame:
    """Return the row count of each community as ``size``."""
    return (
        fill_missing_labels(labels).groupBy("community").agg(F.count("*").alias("size"))
    )


def community_totals(vertices: DataFrame) -> DataFrame:
    """Count ``members`` and sum ``s_in``, ``weight_in`` and ``s_tot`` for each community."""
    return vertices.groupBy("community").agg(
        F.count("*").alias("members"),
        F.sum("s_in").alias("s_in"),
        F.sum("weight_in").alias("weight_in"),
        F.sum(F.col("s_in") + F.col("weight_in")).alias("s_tot"),
    )


def with_totals(vertices: DataFrame) -> DataFrame:
    """Recompute each community's ``s_tot`` and join it onto its vertices."""
    totals = community_totals(vertices).select("community", "s_tot")
    return lookup(vertices.drop("s_tot"), totals, "community")


def label_by_min_vertex(
    members: DataFrame, group_columns: list[str], output_column: str
) -> DataFrame:
    """Add each group's minimum ``vid`` as ``output_column`` and size as ``<output_column>_size``."""
    group_labels = members.groupBy(*group_columns).agg(
        F.min("vid").alias(output_column), F.count("*").alias(f"{output_column}_size")
    )
    return lookup(members, group_labels, group_columns)
