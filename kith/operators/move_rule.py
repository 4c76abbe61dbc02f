"""Run one cycle of vertex moves as a single step on a cached :mod:`~kith.operators.adjacency`.

Values that moves cannot change are stored on the arcs, so a cycle needs only two aggregations and
one join, which looks up the ``community`` and ``s_tot`` of each arc's ``nbr``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.adjacency import Update, with_self_arcs
from kith.operators.edges import arcs
from kith.operators.joins import lookup
from kith.operators.moves import Direction, move_score

_IS_OWN = "weight_in IS NOT NULL"


def neighborhoods(
    edges: DataFrame,
    vertices: DataFrame,
    movable: Column | None = None,
    spread_k: bool = True,
) -> DataFrame:
    """Build the arcs for :class:`MoveRule`, each with the ``k`` of its source vertex.

    A self-arc has ``weight_in`` instead of ``w``. A vertex that is not ``movable`` has only its
    self-arc, so it keeps its community and adds negligible cost. If ``spread_k`` is false, only
    self-arcs have ``k``, which avoids a join and suits serialized blocks.
    """
    vertices_with_k = vertices.withColumn("k", F.col("weight_in") + F.col("s_in"))
    movable_vertices = (
        vertices_with_k if movable is None else vertices_with_k.filter(movable)
    )
    outgoing_arcs = arcs(edges.select("src", "dst", "w"))
    if spread_k:
        outgoing_arcs = lookup(
            outgoing_arcs, movable_vertices.select("vid", "k"), "vid"
        )
    elif movable is not None:
        outgoing_arcs = lookup(
            outgoing_arcs, movable_vertices.select("vid"), "vid", "left_semi"
        )
    return with_self_arcs(
        outgoing_arcs, vertices_with_k.select("vid", "k", "weight_in")
    )


class MoveRule:
    """Aggregate expressions for a move cycle, built once and reused throughout a level.

    ``m`` is the graph weight and ``factor_type`` is the SQL type in which scores are exact. Every
    result has ``vid``, ``k`` and ``inner_weight``, which is ``weight_in`` plus the weight of the
    edges into the vertex's community before the move. Additional columns pass through unchanged:
    ``vertex_columns`` belong to the vertex itself, and ``shared_columns`` have the same value for
    all its neighbours.
    """

    def __init__(
        self,
        m: Column,
        factor_type: str,
        vertex_columns: Sequence[str] = (),
        shared_columns: Sequence[str] = (),
    ):
        self.factors = factor_type
        passthrough_aggs = [F.max(name).alias(name) for name in ("k", *shared_columns)]
        passthrough_aggs += [
            _self_arc_value(name).alias(name) for name in vertex_columns
        ]
        self._per_link = [
            F.sum("w").alias("com_weight"),
            F.max("s_tot").alias("s_tot"),
            F.max("weight_in").alias("weight_in"),
            *passthrough_aggs,
        ]
        self._always = [
            *passthrough_aggs,
            F.expr("max(weight_in + coalesce(com_weight, 0)) AS inner_weight"),
        ]

        current_community = _self_arc_value("community")
        score = move_score(m, F.expr(_IS_OWN), factor_type)
        best_community = F.max(F.when(score > 0, F.struct(score, "community")))[
            "community"
        ]
        destinations = {
            direction: direction.destination(current_community, best_community)
            for direction in Direction
        }
        self._moves = {
            direction: [
                destination.alias("community"),
                (destination != current_community).alias("modified"),
            ]
            for direction, destination in destinations.items()
        }

    def move(self, direction: Direction) -> Update:
        """Return the update that computes each vertex's next ``community`` and ``modified``."""
        return lambda joined_arcs: self._aggregate(joined_arcs, self._moves[direction])

    def describe(self, joined_arcs: DataFrame) -> DataFrame:
        """Return each vertex's record without moving it, flagged ``linked`` if it has edges."""
        self_arc_aggs = {
            name: _self_arc_value(name).alias(name)
            for name in ("community", "s_tot", "modified")
        }
        derived_aggs = [
            F.max("weight_in").alias("weight_in"),
            F.expr("max(k - weight_in) AS s_in"),
            F.expr("count(com_weight) > 0 AS linked"),
        ]
        return self._aggregate(
            joined_arcs,
            [*self_arc_aggs.values(), *derived_aggs],
            self_arc_aggs["modified"],
        )

    def _aggregate(
        self, joined_arcs: DataFrame, vertex_aggs: list[Column], *link_aggs: Column
    ) -> DataFrame:
        links = joined_arcs.groupBy("vid", "community").agg(*self._per_link, *link_aggs)
        return links.groupBy("vid").agg(*vertex_aggs, *self._always)


def _self_arc_value(column_name: str) -> Column:
    """Return an aggregate that selects ``column_name`` from a vertex's self-arc."""
    return F.expr(f"max(if({_IS_OWN}, {column_name}, NULL))")
