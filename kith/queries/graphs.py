"""Queries that profile graph structure and reduce graph size before community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import compaction, edges, estimates
from kith.operators.graph import RECORD_COLUMNS, triplets, build_vertex_table
from kith.operators.similarity import similar_pairs
from kith.plans import components, cores
from kith.queries.shared_sql import EDGES_CTE, LABELLED_GRAPH_CTE
from kith.runtime.scratch import materialize, new_output_folder
from kith.runtime.settings import limit_task_size
from kith.sources.tables import read_edges, read_labelled_graph, read_labels


def merge_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parallel edges by ``(src, dst)``, returning the total weight and row count."""
    return edges.merge_parallel(read_edges(spark, data_dir))


MERGE_PARALLEL_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT src, dst, sum(w)::BIGINT AS w, count(*) AS row_count FROM edges GROUP BY ALL"""


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edges by unordered vertex pair and flag reciprocal pairs."""
    return edges.to_undirected(read_edges(spark, data_dir))


UNDIRECTED_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst, sum(w)::BIGINT AS w,
       count(DISTINCT e.src) = 2 AS reciprocal
FROM edges e GROUP BY 1, 2"""


def weighted_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted degree and neighbour count of each vertex."""
    return edges.degrees(read_edges(spark, data_dir))


WEIGHTED_DEGREE_SQL = f"""
WITH {EDGES_CTE}
SELECT vid, sum(w)::BIGINT AS degree, count(DISTINCT nbr) FILTER (nbr <> vid) AS neighbors
FROM arcs GROUP BY vid"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vertex and edge counts, total weight and density of the graph."""
    return edges.summarize(read_edges(spark, data_dir))


GRAPH_SUMMARY_SQL = f"""
WITH {EDGES_CTE},
sizes AS (
    SELECT (SELECT count(DISTINCT vid) FROM arcs) AS vertices,
           count(DISTINCT (src, dst)) AS edges,
           (SELECT count(*) FROM neighbors WHERE vid < nbr) AS undirected_edges,
           count(DISTINCT src) FILTER (src = dst) AS self_loops,
           coalesce(2 * sum(w), 0)::BIGINT AS graph_weight
    FROM edges)
SELECT *, 2 * edges / nullif(vertices * (vertices - 1), 0) AS density,
       2 * undirected_edges / nullif(vertices * (vertices - 1), 0) AS undirected_density
FROM sizes"""


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each merged edge with the community and total community weight of both endpoints."""
    return triplets(read_labelled_graph(spark, data_dir))


EDGE_TRIPLETS_SQL = f"""
WITH {LABELLED_GRAPH_CTE}
SELECT src, dst, sum(w)::BIGINT AS w, s.community AS src_community, s.s_tot AS src_s_tot,
       d.community AS dst_community, d.s_tot AS dst_s_tot
FROM edges JOIN vertices s ON s.vid = src JOIN vertices d ON d.vid = dst GROUP BY ALL"""


def compact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inter-community edges by community pair, using the input labels."""
    return compaction.collapse_edges(
        read_edges(spark, data_dir), read_labels(spark, data_dir)
    )


COMPACT_EDGES_SQL = f"""
WITH {LABELLED_GRAPH_CTE}
SELECT community AS src, com AS dst, sum(w)::BIGINT AS w
FROM labelled_arcs WHERE community < com GROUP BY ALL"""


def compact_vertices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Collapse each community into one vertex, write the next level and return its vertices."""
    graph_edges = read_edges(spark, data_dir)
    vertices = materialize(
        build_vertex_table(graph_edges, read_labels(spark, data_dir))
    )
    folder = folder or new_output_folder(spark, "compact_vertices")
    _, collapsed_vertices = compaction.write_collapsed(graph_edges, vertices, folder)
    return collapsed_vertices.select(*RECORD_COLUMNS)


COMPACT_VERTICES_SQL = f"""
WITH {LABELLED_GRAPH_CTE},
weights AS (
    SELECT community, weight_in AS inside, 0 AS outside FROM vertices
    UNION ALL
    SELECT community, if(com = community, w, 0), if(com = community, 0, w) FROM labelled_arcs)
SELECT community AS vid, community, sum(inside + outside)::BIGINT AS s_tot,
       sum(inside)::BIGINT AS weight_in, sum(outside)::BIGINT AS s_in, false AS modified
FROM weights GROUP BY community"""


def leaf_folding(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge each leaf into its only neighbour, write the reduced graph and return its vertices."""
    graph_edges = read_edges(spark, data_dir)
    vertices = materialize(compaction.label_leaves(graph_edges))
    folder = folder or new_output_folder(spark, "leaf_folding")
    _, collapsed_vertices = compaction.write_collapsed(graph_edges, vertices, folder)
    return collapsed_vertices.select("vid", "members", "weight_in", "s_in")


LEAF_FOLDING_SQL = f"""
WITH {EDGES_CTE},
leaves AS (
    SELECT vid, min(nbr) AS stem FROM arcs GROUP BY vid
    HAVING count(DISTINCT nbr) = 1 AND min(nbr) <> vid),
folds AS (SELECT * FROM leaves WHERE vid > stem OR stem NOT IN (SELECT vid FROM leaves)),
folded AS (
    SELECT a.vid AS member, coalesce(f.stem, a.vid) AS near, coalesce(g.stem, a.nbr) AS far, w
    FROM arcs a LEFT JOIN folds f ON f.vid = a.vid LEFT JOIN folds g ON g.vid = a.nbr)
SELECT near AS vid, count(DISTINCT member) AS members,
       sum(if(near = far, w, 0))::BIGINT AS weight_in, sum(if(near = far, 0, w))::BIGINT AS s_in
FROM folded GROUP BY near"""


def strongest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the graph by keeping each vertex's top five edges by weight."""
    return edges.keep_top_edges(read_edges(spark, data_dir))


STRONGEST_EDGES_SQL = f"""
WITH {EDGES_CTE},
chosen AS (
    SELECT * FROM neighbors WHERE w > 0
    QUALIFY row_number() OVER (PARTITION BY vid ORDER BY w DESC, nbr) <= 5)
SELECT least(vid, nbr) AS src, greatest(vid, nbr) AS dst, w, count(*) = 2 AS mutual
FROM chosen GROUP BY 1, 2, 3"""


def core_pruning(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Identify the vertices in the 5-core and write the edges between them."""
    graph_edges = read_edges(spark, data_dir)
    core = cores.find_k_core(graph_edges)
    folder = folder or new_output_folder(spark, "core_pruning")
    with limit_task_size(spark, graph_edges.count()):
        cores.core_edges(graph_edges, core).write.parquet(folder)
    return core


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component and component size for each vertex."""
    return components.connected_components(read_edges(spark, data_dir))


def similar_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertex pairs with ten or more neighbours each and Jaccard similarity of at least 0.4."""
    return similar_pairs(read_edges(spark, data_dir))


SIMILAR_VERTICES_SQL = f"""
WITH {EDGES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY vid) AS size FROM neighbors QUALIFY size >= 10)
SELECT a.vid AS vid_a, b.vid AS vid_b, count(*) AS common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.nbr = b.nbr AND a.vid < b.vid
GROUP BY a.vid, b.vid, a.size, b.size HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))"""


def approx_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vertex, edge and community counts."""
    return estimates.estimate_graph_counts(
        read_edges(spark, data_dir), read_labels(spark, data_dir)
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted degree quantiles to measure skew in the graph."""
    return estimates.estimate_degree_quantiles(read_edges(spark, data_dir))


def approx_heavy_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vertices that account for at least 0.1% of all edge endpoints."""
    return estimates.find_heavy_hitters(read_edges(spark, data_dir))


APPROX_HEAVY_VERTICES_SQL = f"""
WITH {EDGES_CTE}
SELECT vid, count(*) AS occurrences FROM arcs GROUP BY vid
HAVING 1000 * count(*) >= (SELECT count(*) FROM arcs)"""
