"""Queries that incrementally update stored tables from a batch or stream of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators.labels import fill_missing_labels
from kith.queries.shared_sql import CHANGES_CTE, EDGES_CTE, LABELS_CTE
from kith.runtime.scratch import new_output_folder
from kith.sources.edge_store import EdgeStore
from kith.sources.membership_store import MembershipStore
from kith.sources.tables import read_edges, read_labels, read_table, stream_table
from kith.streaming.community_watch import (
    CommunityTraffic,
    DailyModularity,
    NewcomerAssignment,
)
from kith.streaming.edge_tables import LiveEdges, WeightedDegrees

_LABELLED_ADDS_CTE = """
labelled_adds AS (
    SELECT changed_at, w, coalesce(s.community, src) AS a, coalesce(d.community, dst) AS b
    FROM adds LEFT JOIN vertex_states s ON s.vid = src LEFT JOIN vertex_states d ON d.vid = dst)"""


def edge_changes_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store ``graph_edges``, merge ``edge_changes`` into it and return the stored edges."""
    folder = folder or new_output_folder(spark, "edge_changes_merge")
    store = EdgeStore(spark, folder)
    store.load(read_edges(spark, data_dir))
    store.apply("changes", read_table(spark, data_dir, "edge_changes"))
    return store.edges().drop("live_since")


EDGE_CHANGES_MERGE_SQL = f"""
WITH {EDGES_CTE}, {CHANGES_CTE}
SELECT src, dst, sum(w)::BIGINT AS w, max(changed_at) AS last_changed_at
FROM (SELECT src, dst, w, changed_at FROM live_adds
      UNION ALL
      SELECT src, dst, w, NULL FROM edges
      ANTI JOIN (SELECT src, dst FROM changes WHERE op = 'drop') USING (src, dst))
GROUP BY src, dst"""


def membership_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the input labels into ``past_labels`` and return the merge action for each vertex."""
    folder = folder or new_output_folder(spark, "membership_upsert")
    store = MembershipStore(spark, folder)
    store.publish("past", read_table(spark, data_dir, "past_labels"))
    return store.publish("present", fill_missing_labels(read_labels(spark, data_dir)))


MEMBERSHIP_UPSERT_SQL = f"""
WITH {LABELS_CTE}
SELECT vid, coalesce(l.community, p.community) AS community, p.community AS previous_community,
       CASE WHEN p.vid IS NULL THEN 'inserted' WHEN l.vid IS NULL THEN 'kept'
            WHEN l.community = p.community THEN 'unchanged' ELSE 'updated' END AS action
FROM labels l FULL JOIN past_labels p USING (vid)"""


def stream_live_edges(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream ``edge_changes`` into an empty graph and return the active edges."""
    folder = folder or new_output_folder(spark, "stream_live_edges")
    job = LiveEdges(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "edge_changes")).drop(
        "last_changed_at"
    )


STREAM_LIVE_EDGES_SQL = f"""
WITH {CHANGES_CTE}
SELECT src, dst, sum(w)::BIGINT AS w, min(changed_at) AS live_since FROM live_adds GROUP BY ALL"""


def stream_weighted_degree(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each vertex's weighted degree from the additions in the ``edge_changes`` stream."""
    folder = folder or new_output_folder(spark, "stream_weighted_degree")
    job = WeightedDegrees(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


STREAM_WEIGHTED_DEGREE_SQL = f"""
WITH {CHANGES_CTE}
SELECT vid, sum(w)::BIGINT AS degree, min(changed_at) AS first_seen, max(changed_at) AS last_seen
FROM (SELECT unnest([src, dst]) AS vid, w, changed_at FROM adds) GROUP BY vid"""


def stream_community_traffic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sum the hourly weight added within and between communities by the ``edge_changes`` stream."""
    folder = folder or new_output_folder(spark, "stream_community_traffic")
    job = CommunityTraffic(spark, folder, read_labels(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


STREAM_COMMUNITY_TRAFFIC_SQL = f"""
WITH {CHANGES_CTE}, {_LABELLED_ADDS_CTE}
SELECT date_trunc('hour', changed_at) AS window_start, least(a, b) AS low_community,
       greatest(a, b) AS high_community, sum(w)::BIGINT AS w, count(*) AS additions
FROM labelled_adds GROUP BY ALL"""


def stream_modularity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream ``edge_changes`` and compute the input labels' modularity on each day's additions."""
    folder = folder or new_output_folder(spark, "stream_modularity")
    job = DailyModularity(spark, folder, read_labels(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


STREAM_MODULARITY_SQL = f"""
WITH {CHANGES_CTE}, {_LABELLED_ADDS_CTE},
sums AS (
    SELECT day, community, sum(w) AS s, sum(if(inside, w, 0)) AS inner_twice
    FROM (SELECT changed_at::DATE AS day, unnest([a, b]) AS community, w, a = b AS inside
          FROM labelled_adds)
    GROUP BY ALL)
SELECT day, sum(s)::BIGINT AS graph_weight, (sum(inner_twice) // 2)::BIGINT AS inner_weight,
       if(sum(s) > 0, sum(inner_twice) / sum(s) - sum(s * s) / (sum(s) * sum(s)), NULL) AS q_full
FROM sums GROUP BY day"""


def stream_newcomer_assignment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign unlabelled vertices from the ``edge_changes`` stream to existing communities."""
    folder = folder or new_output_folder(spark, "stream_newcomer_assignment")
    job = NewcomerAssignment(spark, folder, read_labels(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "edge_changes"))


STREAM_NEWCOMER_ASSIGNMENT_SQL = f"""
WITH {CHANGES_CTE},
labelled AS (SELECT vid, community FROM vertex_states WHERE community IS NOT NULL),
arrivals AS (
    SELECT * FROM (SELECT unnest([src, dst]) AS vid, unnest([dst, src]) AS nbr, w FROM adds)
    ANTI JOIN labelled USING (vid)),
links AS (
    SELECT a.vid, community, sum(w)::BIGINT AS link
    FROM arrivals a JOIN labelled l ON l.vid = nbr GROUP BY ALL HAVING sum(w) > 0),
picks AS (
    SELECT * FROM links
    QUALIFY row_number() OVER (PARTITION BY vid ORDER BY link DESC, community DESC) = 1)
SELECT vid, coalesce(community, vid) AS community, coalesce(link, 0) AS link
FROM (SELECT DISTINCT vid FROM arrivals) LEFT JOIN picks USING (vid)"""
