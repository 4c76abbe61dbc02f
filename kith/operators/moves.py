"""One cycle of synchronous vertex moves for modularity optimisation, as separate DataFrame steps.

All vertices score their adjacent communities against the same snapshot. To keep two neighbours
from swapping communities indefinitely, a cycle lets labels change in one direction only.
:mod:`kith.operators.move_rule` implements the same steps in a form suited to repeated cycles.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import WIDE_PRODUCT, excess_weight
from kith.operators.edges import arcs
from kith.operators.graph import Graph
from kith.operators.joins import lookup
from kith.operators.labels import with_totals
from kith.runtime.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


class Direction(Enum):
    """Whether a cycle allows moves to labels lower or higher than a vertex's current label."""

    LOWER = "lower"
    HIGHER = "higher"

    def destination(self, current: Column, target: Column) -> Column:
        """Return ``target`` if it is non-null and in this direction, otherwise ``current``."""
        return (
            F.least(current, target)
            if self is Direction.LOWER
            else F.greatest(current, target)
        )


def move_score(m: Column, is_own: Column, factors: str) -> Column:
    """Return the modularity gain of placing a vertex in a community, scaled by graph weight ``m``.

    Reads the vertex's ``k`` and ``weight_in``, the community's ``s_tot``, and the ``com_weight``
    between them. The current community (``is_own``) is scored as if the vertex had left it first.
    """
    k = F.col("k")
    s_tot = F.col("s_tot")
    link_weight = F.col("com_weight")
    return (
        F.when(~is_own, excess_weight(m, link_weight, k, s_tot, factors))
        .when(
            s_tot != k,
            excess_weight(m, link_weight + F.col("weight_in"), k, s_tot - k, factors),
        )
        .otherwise(0)
    )


def community_links(graph: Graph) -> DataFrame:
    """Sum edge weights per vertex and adjacent community, including the community's ``s_tot``."""
    neighbor_labels = with_totals(graph.vertices).selectExpr(
        "vid AS nbr", "community AS com", "s_tot"
    )
    labeled_arcs = lookup(arcs(graph.edges), neighbor_labels, "nbr")
    return labeled_arcs.groupBy("vid", "com", "s_tot").agg(
        F.sum("w").alias("com_weight")
    )


def _score_links(graph: Graph) -> DataFrame:
    graph.require_positive_weight()
    vertices = graph.vertices.selectExpr(
        "vid", "community", "weight_in", "weight_in + s_in AS k"
    )
    is_own = F.col("com") == F.col("community")
    return lookup(community_links(graph), vertices, "vid").select(
        "vid",
        "com",
        is_own.alias("own"),
        move_score(graph.m, is_own, graph.factors).alias("dq_m"),
    )


def move_scores(graph: Graph) -> DataFrame:
    """Return ``dq_m``, the exact gain scaled by graph weight, per vertex and adjacent ``com``."""
    return _score_links(graph).withColumn("dq_m", F.col("dq_m").cast(WIDE_PRODUCT))


def with_best_community(graph: Graph) -> DataFrame:
    """Add each vertex's highest positive score, ``dq_m``, and the matching community, ``best``.

    Ties go to the largest label. Defaults to the current community and 0 if no score is positive.
    """
    gains = _score_links(graph).filter("dq_m > 0")
    best_moves = gains.groupBy("vid").agg(F.max(F.struct("dq_m", "com")).alias("pick"))
    return graph.vertices.join(best_moves, "vid", "left").select(
        *graph.vertices.columns,
        F.coalesce("pick.com", "community").alias("best"),
        F.coalesce("pick.dq_m", F.lit(0)).cast(WIDE_PRODUCT).alias("dq_m"),
    )


@dataclass(frozen=True)
class Cycle:
    """The graph after one cycle, and the number of vertices that moved in it."""

    graph: Graph
    moved: int

    @property
    def vertices(self) -> DataFrame:
        """The vertices with recomputed community totals and the ``modified`` flag."""
        return with_totals(self.graph.vertices)


def run_cycle(graph: Graph, direction: Direction) -> Cycle:
    """Move each vertex whose best community is in ``direction``, with no second-best fallback."""
    current = F.col("community")
    destination = direction.destination(current, F.col("best"))
    updates = {"community": destination, "modified": destination != current}
    updated_vertices = (
        with_best_community(graph).withColumns(updates).drop("best", "dq_m")
    )
    vertices, metrics = materialize_with_metrics(
        updated_vertices, moved=F.count_if("modified")
    )
    log.info(
        "a cycle towards %s labels moved %d vertices", direction.value, metrics["moved"]
    )
    return Cycle(replace(graph, vertices=vertices), metrics["moved"])
