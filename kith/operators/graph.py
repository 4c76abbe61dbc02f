"""A labelled graph: edge and vertex tables, plus the statistics used to size query plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.errors import GraphWeightError, InputError
from kith.functions.measures import factor_type, sum_or_zero
from kith.operators.edges import merge_parallel
from kith.operators.end_sums import SUM_COLUMNS, end_sums
from kith.operators.joins import lookup_endpoints
from kith.operators.labels import with_totals
from kith.runtime.scratch import materialize_with_metrics

RECORD_COLUMNS = ("vid", "community", "s_tot", "weight_in", "s_in", "modified")


def build_vertex_table(
    edges: DataFrame, labels: DataFrame | None = None, edge_count: int = 0
) -> DataFrame:
    """Build a table with one row for each vertex in ``edges`` or ``labels``.

    Extra columns of ``labels`` are passed through. ``arc_count`` is the number of arcs of a vertex
    and ``absolute_degree`` is the sum of their absolute weights. Pass ``edge_count`` when it is
    cheap to compute; see :func:`~kith.operators.end_sums.end_sums`.
    """
    null_bigint = F.lit(None).cast("bigint")
    partial_sums = end_sums(edges, edge_count).withColumns(
        {"community": null_bigint, "weight_in": null_bigint}
    )
    if labels is not None:
        partial_sums = partial_sums.unionByName(
            labels.drop(*SUM_COLUMNS), allowMissingColumns=True
        )
    agg_exprs = {"community": F.coalesce(F.max("community"), "vid")}
    agg_exprs |= {name: sum_or_zero(name) for name in ("weight_in", *SUM_COLUMNS)}
    agg_exprs |= {
        name: F.max(name)
        for name in partial_sums.columns
        if name not in ("vid", *agg_exprs)
    }
    return partial_sums.groupBy("vid").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def build_initial_records(vertices: DataFrame) -> DataFrame:
    """Initialize ``s_tot`` and ``modified`` for vertices in singleton communities."""
    return vertices.withColumns(
        {"s_tot": F.expr("weight_in + s_in"), "modified": F.lit(False)}
    )


@dataclass(frozen=True)
class Graph:
    """An edge table with its materialized vertex table and summary statistics.

    ``weight`` is the graph weight m. ``magnitude`` is the same sum over absolute weights, so it
    bounds every degree, link weight and community total even when weights are negative.
    ``most_arcs`` is the maximum ``arc_count`` of any vertex.
    """

    edges: DataFrame
    vertices: DataFrame
    weight: int
    magnitude: int
    vertex_count: int
    arc_count: int
    most_arcs: int

    @classmethod
    def from_edges(
        cls, edges: DataFrame, labels: DataFrame | None = None, edge_count: int = 0
    ) -> Graph:
        """Build a graph from edges, using singleton communities if ``labels`` is omitted."""
        return cls.from_tables(edges, build_vertex_table(edges, labels, edge_count))

    @classmethod
    def from_tables(cls, edges: DataFrame, vertices: DataFrame) -> Graph:
        """Materialize ``vertices`` and collect graph statistics in the same pass.

        ``vertices`` is the output of :func:`build_vertex_table` for ``edges``.
        """
        materialized_vertices, metrics = materialize_with_metrics(
            vertices,
            weight=sum_or_zero(F.col("weight_in") + F.col("s_in")),
            magnitude=sum_or_zero(F.abs("weight_in") + F.col("absolute_degree")),
            vertex_count=F.count("*"),
            arc_count=sum_or_zero("arc_count"),
            most_arcs=F.coalesce(F.max("arc_count"), F.lit(0)),
            null_ids=F.count_if(F.col("vid").isNull()),
        )
        if metrics.pop("null_ids"):
            raise InputError("an edge has a null endpoint, or a label has a null vid")
        return cls(edges, materialized_vertices, **metrics)

    @property
    def factors(self) -> str:
        """The SQL type in which products of this graph's weights are exact."""
        return factor_type(self.magnitude)

    @property
    def m(self) -> Column:
        """The graph weight as a literal column."""
        return F.lit(self.weight).cast("bigint")

    def require_positive_weight(self) -> None:
        """Raise if the graph weight is not positive, since modularity is then undefined."""
        if self.weight <= 0:
            raise GraphWeightError(self.weight)


def triplets(graph: Graph) -> DataFrame:
    """Merge parallel edges and add the ``community`` and ``s_tot`` of both endpoints."""
    vertex_attributes = with_totals(graph.vertices).select("vid", "community", "s_tot")
    return lookup_endpoints(
        merge_parallel(graph.edges).drop("row_count"), vertex_attributes
    )
