"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

In each step, every vertex points to its neighbour with the smallest hash. Vertices that reach the
same representative within a few hops are merged, and the edges are rewritten between the
representatives. The graph shrinks by a constant factor per step regardless of diameter or id order,
so even a long chain takes few steps, and a hub merges with all its leaves in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.edges import arcs
from kith.operators.graph import Graph
from kith.operators.joins import lookup, lookup_endpoints
from kith.operators.labels import inner_edges, label_by_min_vertex
from kith.runtime.scratch import release_scratch, materialize, materialize_with_metrics

_EXTRA_HOPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each endpoint's ``component`` (the smallest vertex id in it) and ``component_size``."""
    mappings: list[DataFrame] = []
    pairs = edges.select("src", "dst")
    has_edges = True
    while has_edges:
        mappings.append(_assign_representatives(pairs))
        cross_edges = lookup_endpoints(pairs, mappings[-1]).filter(
            "src_head != dst_head"
        )
        contracted = cross_edges.selectExpr(
            "least(src_head, dst_head) AS src", "greatest(src_head, dst_head) AS dst"
        )
        previous_pairs = pairs
        pairs, metrics = materialize_with_metrics(
            contracted.distinct(), pairs=F.count("*")
        )
        release_scratch(previous_pairs)
        has_edges = metrics["pairs"] > 0

    # Ids are rehashed in every step, so a root is only unique together with its last step.
    roots = mappings[-1].select(
        "vid", F.expr("head AS root"), F.lit(len(mappings) - 1).alias("step")
    )
    for step in reversed(range(len(mappings) - 1)):
        roots = lookup(
            mappings[step], roots.withColumnRenamed("vid", "head"), "head", "left"
        ).select(
            "vid",
            F.coalesce("root", "head").alias("root"),
            F.coalesce("step", F.lit(step)).alias("step"),
        )
    roots = materialize(roots)
    release_scratch(*mappings)
    return label_by_min_vertex(roots, ["root", "step"], "component").drop(
        "root", "step"
    )


def _assign_representatives(pairs: DataFrame) -> DataFrame:
    """Map each ``vid`` to ``head``, its id in the next step; vertices sharing one are connected."""
    # Hashing a single bigint is collision-free, so the hash can serve as the new id.
    pointers = materialize(
        arcs(pairs).groupBy("vid").agg(F.min(F.xxhash64("nbr")).alias("target"))
    )
    next_hops = pointers.selectExpr("xxhash64(vid) AS target", "target AS next")
    walks = pointers
    for _ in range(_EXTRA_HOPS):
        hop = lookup(walks, next_hops, "target")
        walks = hop.selectExpr("vid", "target AS last", "next AS target")
    # Every pointer chain ends in a 2-cycle, and a walk may stop on either of its vertices.
    representatives = materialize(
        walks.selectExpr("vid", "least(last, target) AS head")
    )
    release_scratch(pointers)
    return representatives


def connected_pieces(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``piece`` column to ``vid, community`` labels, which must cover every vertex.

    ``piece`` is the smallest vertex id in the vertex's connected component within its community.
    """
    intra_edges = materialize(
        inner_edges(edges.select("src", "dst"), labels).drop("community")
    )
    with_components = labels.join(connected_components(intra_edges), "vid", "left")
    release_scratch(intra_edges)
    return with_components.selectExpr(
        "vid", "community", "coalesce(component, vid) AS piece"
    )


def split_communities(graph: Graph) -> DataFrame:
    """Return :func:`connected_pieces` with each community's component count, ``pieces``."""
    members = materialize(connected_pieces(graph.edges, graph.vertices))
    component_counts = members.groupBy("community").agg(
        F.expr("count_if(vid = piece) AS pieces")
    )
    return lookup(members, component_counts, "community")
