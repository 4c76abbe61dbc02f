"""Queries that export a level as text, or parse and analyse previously exported levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import hierarchy
from kith.operators.audit import audit_levels, score_levels
from kith.operators.edges import merge_parallel
from kith.operators.labels import with_totals
from kith.queries.shared_sql import EDGES_CTE, LABELLED_GRAPH_CTE
from kith.runtime.scratch import materialize, new_output_folder
from kith.sources import level_text
from kith.sources.tables import read_edges, read_labelled_graph, read_table

SAVED_RECORDS_CTE = r"""
lines AS (
    SELECT split_part(folder, '.', 1) AS kind, split_part(folder, '.', 2)::INT AS level, line,
           [TRY_CAST(digits AS BIGINT) FOR digits IN regexp_extract_all(line, '-?\d+')] AS n
    FROM level_lines WHERE regexp_full_match(folder, '(vertices|edges)\.\d{1,9}')),
judged AS (
    SELECT *, list_count(n) = len(n) AND regexp_replace(line, '-?\d+', '0', 'g') = if(
        kind = 'edges', 'Edge(0,0,0)',
        '(0,{community:0,SigmaTotal:0,internalWeight:0,nodeWeight:0})'
    ) AS readable
    FROM lines),
records AS (
    SELECT level, n[1] AS vid, max(n)[2] AS community, max(n)[3] AS s_tot, max(n)[4] AS weight_in,
           max(n)[5] AS s_in, count(DISTINCT n) AS versions
    FROM judged WHERE kind = 'vertices' AND readable GROUP BY 1, 2)"""

_ANCESTORS_CTE = """
climbs AS (
    SELECT vid, community, level FROM records WHERE level = 0
    UNION ALL
    SELECT c.vid, r.community, r.level
    FROM climbs c JOIN records r ON r.level = c.level + 1 AND r.vid = c.community)"""


def export_vertices_text(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the vertices of the labelled graph as text to the ``vertices.0`` directory."""
    records = with_totals(read_labelled_graph(spark, data_dir).vertices)
    folder = folder or new_output_folder(spark, "export_vertices_text")
    return level_text.write_vertex_lines(records, folder, 0).select("vid", "line")


EXPORT_VERTICES_TEXT_SQL = f"""
WITH {LABELLED_GRAPH_CTE}
SELECT vid, printf('(%d,{{community:%d,SigmaTotal:%d,internalWeight:%d,nodeWeight:%d}})',
                   vid, community, s_tot, weight_in, s_in) AS line
FROM vertices"""


def export_edges_text(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the merged edges as text to the ``edges.0`` directory."""
    merged_edges = merge_parallel(read_edges(spark, data_dir))
    folder = folder or new_output_folder(spark, "export_edges_text")
    return level_text.write_edge_lines(merged_edges, folder, 0).drop("w")


EXPORT_EDGES_TEXT_SQL = f"""
WITH {EDGES_CTE}
SELECT src, dst, printf('Edge(%d,%d,%d)', src, dst, sum(w)::BIGINT) AS line
FROM edges GROUP BY src, dst"""


def saved_levels_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each level-0 vertex in ``level_lines`` to its top-level community."""
    lines = read_table(spark, data_dir, "level_lines")
    return hierarchy.top_communities(level_text.vertex_labels(lines))


SAVED_LEVELS_FLATTEN_SQL = f"""
WITH RECURSIVE {SAVED_RECORDS_CTE}, {_ANCESTORS_CTE}
SELECT vid, arg_max(community, level) AS community, max(level) AS last_level,
       max(level) = (SELECT max(level) FROM records) AS complete
FROM climbs GROUP BY vid"""


def saved_levels_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities in ``level_lines`` with their sizes and parents."""
    lines = read_table(spark, data_dir, "level_lines")
    return hierarchy.community_tree(level_text.vertex_labels(lines))


SAVED_LEVELS_TREE_SQL = f"""
WITH RECURSIVE {SAVED_RECORDS_CTE}, {_ANCESTORS_CTE},
nodes AS (SELECT level, community, count(*) AS children FROM records GROUP BY ALL),
reached AS (SELECT level, community, count(*) AS leaves FROM climbs GROUP BY ALL)
SELECT n.level, n.community, children, coalesce(leaves, 0) AS leaves, p.community AS parent
FROM nodes n LEFT JOIN reached USING (level, community)
LEFT JOIN records p ON p.level = n.level + 1 AND p.vid = n.community"""


def saved_levels_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved level's degrees and community totals against its edges."""
    lines = read_table(spark, data_dir, "level_lines")
    vertices, edges = (
        materialize(
            level_text.parse_level_lines(lines, record_type).drop("folder", "line")
        )
        for record_type in ("vertices", "edges")
    )
    bad_lines = vertices.unionByName(edges, allowMissingColumns=True).filter(
        "NOT readable"
    )
    return audit_levels(
        level_text.vertex_records(vertices), edges.filter("readable"), bad_lines
    )


SAVED_LEVELS_AUDIT_SQL = f"""
WITH {SAVED_RECORDS_CTE},
kept AS (SELECT DISTINCT level, n FROM judged WHERE kind = 'edges' AND readable),
degrees AS (
    SELECT level, vid, sum(w) AS degree
    FROM (SELECT level, unnest(n[1:2]) AS vid, n[3] AS w FROM kept) GROUP BY ALL),
checked AS (
    SELECT *, sum(weight_in + s_in) OVER (PARTITION BY level, community) AS total
    FROM records LEFT JOIN degrees USING (level, vid))
SELECT level, bad_lines,
       (SELECT count(*) FROM records WHERE level = l.level) AS vertices,
       (SELECT count(*) FROM kept WHERE level = l.level) AS edges,
       (SELECT coalesce(sum(weight_in + s_in), 0)::BIGINT FROM records WHERE level = l.level)
           AS graph_weight,
       (SELECT count(*) FROM checked WHERE level = l.level AND s_in <> coalesce(degree, 0))
           AS wrong_degrees,
       (SELECT count(*) FROM checked WHERE level = l.level AND s_tot <> total) AS wrong_totals,
       (SELECT count(*) FROM degrees ANTI JOIN records USING (level, vid) WHERE level = l.level)
           AS missing_vertices
FROM (SELECT level, count(*) FILTER (NOT readable) AS bad_lines FROM judged GROUP BY level) l"""


def saved_levels_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of each level in ``level_lines`` to help choose which to reuse."""
    lines = read_table(spark, data_dir, "level_lines")
    records = level_text.vertex_records(level_text.parse_level_lines(lines, "vertices"))
    edges = level_text.parse_level_lines(lines, "edges").filter("readable")
    return score_levels(materialize(records), edges)


SAVED_LEVELS_MODULARITY_SQL = f"""
WITH {SAVED_RECORDS_CTE},
inside AS (
    SELECT a.level, a.community, sum(n[3]) AS w
    FROM (SELECT DISTINCT level, n FROM judged WHERE kind = 'edges' AND readable) e
    JOIN records a ON a.level = e.level AND a.vid = n[1]
    JOIN records b ON b.level = e.level AND b.vid = n[2] AND b.community = a.community
    GROUP BY ALL),
totals AS (
    SELECT level, community, sum(weight_in) AS weight_in, sum(weight_in + s_in) AS s
    FROM records GROUP BY ALL)
SELECT level, sum(s)::BIGINT AS graph_weight, count(*) AS communities,
       if(sum(s) > 0, sum(weight_in + 2 * coalesce(w, 0)) / sum(s) - sum(s * s) / pow(sum(s), 2),
          NULL) AS q_full
FROM totals LEFT JOIN inside USING (level, community) GROUP BY level"""
