"""Compute the overall and per-vertex modularity of a labelling.

Two variants are reported. ``q_full`` is standard modularity. ``q`` sums only the positive
contributions of non-isolated vertices, and determines whether detection continues to another level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import (
    WIDE_PRODUCT,
    as_modularity,
    sum_or_zero,
    excess_weight,
)
from kith.operators.edges import arcs
from kith.operators.graph import Graph
from kith.operators.labels import inner_edges, with_totals


def _with_inner_weight(graph: Graph) -> DataFrame:
    """Return the vertices with ``s_tot``, ``k``, ``inner_weight`` and a ``linked`` flag."""
    graph.require_positive_weight()
    internal_arcs = arcs(inner_edges(graph.edges, graph.vertices))
    internal_weights = internal_arcs.groupBy("vid").agg(F.sum("w").alias("own_link"))
    return (
        with_totals(graph.vertices)
        .join(internal_weights, "vid", "left")
        .selectExpr(
            "vid",
            "community",
            "s_tot",
            "weight_in + s_in AS k",
            "weight_in + coalesce(own_link, 0) AS inner_weight",
            "arc_count > 0 AS linked",
        )
    )


def _share_numerator(graph: Graph) -> Column:
    return excess_weight(
        graph.m, F.col("inner_weight"), F.col("k"), F.col("s_tot"), graph.factors
    )


def numerator_sums(graph: Graph) -> dict[str, Column]:
    """Return exact integer aggregates over all vertices for ``q`` and ``q_full`` times ``m**2``."""
    numerator = _share_numerator(graph)
    return {
        "q": sum_or_zero(F.when(F.col("linked") & (numerator > 0), numerator)),
        "q_full": sum_or_zero(numerator),
    }


def vertex_shares(graph: Graph) -> DataFrame:
    """Compute each non-isolated vertex's contribution to ``q`` as ``share``.

    A negative ``numerator`` indicates that the vertex is a poor fit for its community.
    """
    numerator = _share_numerator(graph)
    linked_vertices = _with_inner_weight(graph).filter("linked")
    return linked_vertices.select(
        "vid",
        "community",
        "inner_weight",
        numerator.cast(WIDE_PRODUCT).alias("numerator"),
        as_modularity(F.greatest(numerator, F.lit(0)), graph.m).alias("share"),
    )


def score_labelling(graph: Graph) -> DataFrame:
    """Return one row with ``graph_weight``, the number of ``communities``, ``q`` and ``q_full``."""
    sums = numerator_sums(graph)
    agg_exprs = [total.alias(name) for name, total in sums.items()]
    by_community = _with_inner_weight(graph).groupBy("community").agg(*agg_exprs)
    return by_community.agg(
        graph.m.alias("graph_weight"),
        F.count("*").alias("communities"),
        *[as_modularity(F.sum(name), graph.m).alias(name) for name in sums],
    )
