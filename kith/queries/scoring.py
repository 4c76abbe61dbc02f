"""Queries that expose individual modularity optimisation steps on the input labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import labels, moves
from kith.operators.graph import build_vertex_table
from kith.operators.modularity import score_labelling, vertex_shares
from kith.operators.moves import Direction
from kith.plans.local_moving import run_cycle_pair
from kith.queries.shared_sql import LABELLED_GRAPH_CTE
from kith.sources.tables import read_edges, read_labelled_graph, read_labels


def _scores_sql(state: str) -> str:
    """Build the ``<state>_scores`` and ``<state>_best`` CTEs for the vertex table ``state``."""
    return f"""
{state}_scores AS (
    SELECT vid, com, l.s_tot, com_weight, com = v.community AS own,
           CASE WHEN com <> v.community THEN m * com_weight - k * l.s_tot
                WHEN l.s_tot = k THEN 0
                ELSE m * (com_weight + weight_in) - k * (l.s_tot - k) END AS dq_m
    FROM (SELECT a.vid, n.community AS com, n.s_tot, sum(w)::BIGINT AS com_weight
          FROM arcs a JOIN {state} n ON n.vid = a.nbr GROUP BY ALL) l
    JOIN {state} v USING (vid)),
{state}_best AS (
    SELECT vid, com AS best, dq_m FROM {state}_scores WHERE dq_m > 0
    QUALIFY row_number() OVER (PARTITION BY vid ORDER BY dq_m DESC, com DESC) = 1)"""


def _cycle_sql(before: str, comparison: str, after: str) -> str:
    """Build the CTEs that apply one move cycle to vertex table ``before``, producing ``after``."""
    return f"""{_scores_sql(before)},
{after} AS (
    SELECT *, (sum(k) OVER (PARTITION BY community))::BIGINT AS s_tot
    FROM (SELECT vid, k, m, weight_in,
                 if(best {comparison} v.community, best, v.community) AS community,
                 coalesce(best {comparison} v.community, false) AS modified
          FROM {before} v LEFT JOIN {before}_best USING (vid)))"""


_MODULARITY_TERMS_CTE = """
shares AS (
    SELECT *, m * inner_weight - k * s_tot AS numerator
    FROM (SELECT v.*, (weight_in + coalesce(inside, 0))::BIGINT AS inner_weight
          FROM vertices v LEFT JOIN (
              SELECT vid, sum(w) AS inside FROM labelled_arcs WHERE com = community GROUP BY vid
          ) USING (vid)))"""


def community_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count and weight totals of each community."""
    vertices = build_vertex_table(
        read_edges(spark, data_dir), read_labels(spark, data_dir)
    )
    return labels.community_totals(vertices)


COMMUNITY_TOTALS_SQL = f"""
WITH {LABELLED_GRAPH_CTE}
SELECT community, count(*) AS members, sum(s_in)::BIGINT AS s_in,
       sum(weight_in)::BIGINT AS weight_in, sum(k)::BIGINT AS s_tot
FROM vertices GROUP BY community"""


def neighbor_community_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum edge weights by vertex and adjacent community."""
    return moves.community_links(read_labelled_graph(spark, data_dir))


NEIGHBOR_COMMUNITY_WEIGHTS_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_scores_sql("vertices")}
SELECT vid, com, s_tot, com_weight FROM vertices_scores"""


def delta_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity gain, scaled by graph weight, per vertex and adjacent community."""
    return moves.move_scores(read_labelled_graph(spark, data_dir))


DELTA_Q_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_scores_sql("vertices")}
SELECT vid, com, own, dq_m::DECIMAL(38, 0) AS dq_m FROM vertices_scores"""


def best_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community with the highest modularity gain for each vertex that has an edge."""
    vertices = moves.with_best_community(read_labelled_graph(spark, data_dir))
    return vertices.filter("arc_count > 0").select("vid", "community", "best", "dq_m")


BEST_COMMUNITY_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_scores_sql("vertices")}
SELECT vid, community, coalesce(best, community) AS best, coalesce(dq_m, 0)::DECIMAL(38, 0) AS dq_m
FROM vertices LEFT JOIN vertices_best USING (vid) WHERE linked"""


def move_cycle_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and totals after one move cycle towards lower labels."""
    cycle = moves.run_cycle(read_labelled_graph(spark, data_dir), Direction.LOWER)
    return cycle.vertices.select("vid", "community", "s_tot", "modified")


MOVE_CYCLE_LOW_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_cycle_sql("vertices", "<", "moved")}
SELECT vid, community, s_tot, modified FROM moved"""


def move_cycle_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and totals after one move cycle towards higher labels."""
    cycle = moves.run_cycle(read_labelled_graph(spark, data_dir), Direction.HIGHER)
    return cycle.vertices.select("vid", "community", "s_tot", "modified")


MOVE_CYCLE_HIGH_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_cycle_sql("vertices", ">", "moved")}
SELECT vid, community, s_tot, modified FROM moved"""


def move_cycle_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a move cycle towards lower labels, then higher, and return the labels after each."""
    return run_cycle_pair(read_labelled_graph(spark, data_dir))


MOVE_CYCLE_PAIR_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_cycle_sql("vertices", "<", "low")}, {_cycle_sql("low", ">", "high")}
SELECT vid, low.community AS after_low, high.community, high.s_tot,
       low.modified::INT + high.modified::INT AS moves
FROM low JOIN high USING (vid)"""


def vertex_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's modularity contribution to help identify poorly assigned vertices."""
    return vertex_shares(read_labelled_graph(spark, data_dir))


VERTEX_MODULARITY_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_MODULARITY_TERMS_CTE}
SELECT vid, community, inner_weight, numerator::DECIMAL(38, 0) AS numerator,
       greatest(numerator, 0) / (m * m) AS share
FROM shares WHERE linked"""


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph weight, community count, and clamped and unclamped modularity."""
    return score_labelling(read_labelled_graph(spark, data_dir))


MODULARITY_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_MODULARITY_TERMS_CTE}
SELECT m::BIGINT AS graph_weight, count(DISTINCT community) AS communities,
       sum(if(linked, greatest(numerator, 0), 0)) / (m * m) AS q,
       sum(numerator) / (m * m) AS q_full
FROM shares GROUP BY m"""
