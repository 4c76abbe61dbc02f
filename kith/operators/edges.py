"""Edge table transformations and metrics that do not depend on community labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import pair_density, sum_or_zero
from kith.operators.joins import lookup_endpoints
from kith.operators.ranking import top_per_group


def with_default_weight(df: DataFrame) -> DataFrame:
    """Default the weight ``w`` to 1 where it is null or the column is missing."""
    weight = F.col("w") if "w" in df.columns else F.lit(None)
    return df.withColumn("w", F.coalesce(weight, F.lit(1)).cast("bigint"))


def merge_parallel(edges: DataFrame) -> DataFrame:
    """Sum weights by directed ``(src, dst)`` pair; ``row_count`` is the number of merged rows."""
    return edges.groupBy("src", "dst").agg(
        F.sum("w").alias("w"), F.count("*").alias("row_count")
    )


def to_undirected(edges: DataFrame, *group_columns: str) -> DataFrame:
    """Sum both directions into one row with ``src <= dst``, flagged ``reciprocal`` if both exist.

    ``group_columns`` are additional grouping keys.
    """
    src, dst = F.col("src"), F.col("dst")
    ordered_endpoints = [
        F.least(src, dst).alias("src"),
        F.greatest(src, dst).alias("dst"),
    ]
    return edges.groupBy(*ordered_endpoints, *group_columns).agg(
        F.sum("w").alias("w"),
        (F.bool_or(src < dst) & F.bool_or(src > dst)).alias("reciprocal"),
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return one edge with ``src < dst`` per pair of adjacent vertices, excluding self-loops."""
    return to_undirected(edges.filter("src != dst")).drop("reciprocal")


def positive_pairs(edges: DataFrame) -> DataFrame:
    """Return the neighbour pairs whose total weight is positive."""
    return neighbor_pairs(edges).filter("w > 0")


def arcs(edges: DataFrame) -> DataFrame:
    """Explode each edge into one ``vid, nbr`` arc per direction; a self-loop appears twice.

    Endpoint columns ``src_<name>`` and ``dst_<name>`` become ``<name>`` and ``nbr_<name>``. Other
    columns are copied to both arcs.
    """
    endpoint_columns = [
        name.removeprefix("src_") for name in edges.columns if name.startswith("src_")
    ]
    shared_columns = [
        name for name in edges.columns if name.split("_")[0] not in ("src", "dst")
    ]
    arc_structs = [
        F.struct(
            F.col(source).alias("vid"),
            F.col(target).alias("nbr"),
            *[F.col(f"{source}_{name}").alias(name) for name in endpoint_columns],
            *[
                F.col(f"{target}_{name}").alias(f"nbr_{name}")
                for name in endpoint_columns
            ],
        )
        for source, target in (("src", "dst"), ("dst", "src"))
    ]
    return edges.select(F.inline(F.array(*arc_structs)), *shared_columns)


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoint ids as ``vid``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Compute each endpoint's weighted ``degree`` and its number of distinct ``neighbors``.

    Self-loops count twice towards the degree.
    """
    return (
        arcs(to_undirected(edges))
        .groupBy("vid")
        .agg(
            F.sum("w").alias("degree"),
            F.count_if(F.expr("vid != nbr")).alias("neighbors"),
        )
    )


def orient_by_degree(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Orient each pair away from the endpoint with fewer ``neighbors``, in :func:`arcs` format.

    This bounds each out-degree by ``sqrt(2 * pairs)`` and leaves hubs with almost no outgoing arcs.
    """
    return arcs(lookup_endpoints(pairs, vertices)).filter(
        "(neighbors, vid) < (nbr_neighbors, nbr)"
    )


def summarize(edges: DataFrame) -> DataFrame:
    """Return one row with the graph's size, weight and density, computed in a single scan.

    ``edges`` and ``density`` count each stored direction separately and include self-loops. Their
    ``undirected_`` counterparts count each pair of distinct vertices once.
    """
    vid, nbr = F.col("vid"), F.col("nbr")
    agg_exprs = {
        "edges": F.sum(F.when(vid <= nbr, 1 + F.col("reciprocal").cast("int"))),
        "undirected_edges": F.count_if(vid < nbr),
        "self_loops": F.max((vid == nbr).cast("int")),
        "graph_weight": F.sum("w"),
    }
    by_vertex = (
        arcs(to_undirected(edges))
        .groupBy("vid")
        .agg(*[c.alias(n) for n, c in agg_exprs.items()])
    )
    totals = by_vertex.agg(
        F.count("*").alias("vertices"),
        *[sum_or_zero(name).alias(name) for name in agg_exprs],
    )
    adjusted_totals = totals.withColumn("edges", F.col("edges") - F.col("self_loops"))
    return adjusted_totals.withColumns(
        {
            "density": pair_density(F.col("edges"), F.col("vertices")),
            "undirected_density": pair_density(
                F.col("undirected_edges"), F.col("vertices")
            ),
        }
    )


def keep_top_edges(edges: DataFrame, per_vertex: int = 5) -> DataFrame:
    """Sparsify a graph to the top ``per_vertex`` positive pairs of each vertex by weight.

    Ties go to the smallest neighbour id. ``mutual`` flags pairs selected for both endpoints.
    """
    top_arcs = top_per_group(
        arcs(positive_pairs(edges)), "vid", [F.desc("w"), "nbr"], per_vertex
    )
    return top_arcs.groupBy(
        F.least("vid", "nbr").alias("src"), F.greatest("vid", "nbr").alias("dst")
    ).agg(F.max("w").alias("w"), (F.count("*") == 2).alias("mutual"))
