"""Queries that profile, evaluate and post-process the communities given by the input labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import comparison, estimates, quality
from kith.operators.triangles import count_triangles
from kith.plans.components import split_communities
from kith.plans.propagation import rank_members
from kith.queries.shared_sql import LABELLED_GRAPH_CTE, LABELS_CTE
from kith.sources.tables import read_edges, read_labelled_graph, read_labels, read_table

_COMMUNITIES_CTE = """
communities AS (
    SELECT community, m, count(*) AS members, sum(weight_in) AS weight_in, sum(k) AS s_tot
    FROM vertices GROUP BY ALL),
community_links AS (
    SELECT community, com, sum(w)::BIGINT AS link
    FROM labelled_arcs WHERE community <> com GROUP BY ALL)"""

_SIZES_CTE = (
    "sizes AS (SELECT community, count(*) AS size FROM labels GROUP BY community)"
)


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, internal and cut weight, conductance, density and modularity per community."""
    return quality.rate_communities(read_labelled_graph(spark, data_dir))


COMMUNITY_QUALITY_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_COMMUNITIES_CTE},
sums AS (
    SELECT c.*, (sum(if(com = community, w, 0)) // 2)::BIGINT AS inner_weight,
           sum(if(com <> community, w, 0))::BIGINT AS cut_weight,
           count(DISTINCT (vid, nbr)) FILTER (com = community AND vid <> nbr) AS ordered_pairs
    FROM communities c LEFT JOIN labelled_arcs USING (community) GROUP BY ALL)
SELECT community, members, inner_weight, cut_weight,
       if(least(s_tot, m - s_tot) > 0, cut_weight / least(s_tot, m - s_tot), NULL) AS conductance,
       ordered_pairs / nullif(members * (members - 1), 0) AS density,
       (weight_in + 2 * inner_weight) / m - pow(s_tot / m, 2) AS contribution
FROM sums"""


def community_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the community size distribution, with cumulative vertex share by descending size."""
    return quality.size_distribution(read_labels(spark, data_dir))


COMMUNITY_SIZE_DISTRIBUTION_SQL = f"""
WITH {LABELS_CTE}, {_SIZES_CTE}
SELECT size, count(*) AS communities, sum(size)::BIGINT AS vertices,
       sum(sum(size)) OVER (ORDER BY size DESC) / (SELECT count(*) FROM labels) AS share_at_least
FROM sizes GROUP BY size"""


def community_top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three members of each community by intra-community edge weight."""
    return quality.top_members(
        read_edges(spark, data_dir), read_labels(spark, data_dir)
    )


COMMUNITY_TOP_MEMBERS_SQL = f"""
WITH {LABELLED_GRAPH_CTE},
members AS (
    SELECT community, vid, sum(w)::BIGINT AS inner_weight
    FROM labelled_arcs WHERE com = community AND vid <> nbr GROUP BY ALL HAVING sum(w) > 0)
SELECT community,
       (row_number() OVER (PARTITION BY community ORDER BY inner_weight DESC, vid))::INT
           AS position,
       vid, inner_weight
FROM members QUALIFY position <= 3"""


def community_member_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank using only intra-community edges."""
    return rank_members(read_edges(spark, data_dir), read_labels(spark, data_dir))


def bridge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with inter-community edges and their participation coefficients."""
    return quality.bridges(read_edges(spark, data_dir), read_labels(spark, data_dir))


BRIDGE_VERTICES_SQL = f"""
WITH {LABELLED_GRAPH_CTE},
spread AS (
    SELECT vid, community, com, count(DISTINCT nbr) AS n
    FROM labelled_arcs WHERE vid <> nbr GROUP BY ALL)
SELECT vid, community, sum(n)::BIGINT AS neighbors,
       (sum(n) FILTER (com <> community))::BIGINT AS outside_neighbors,
       count(*) FILTER (com <> community) AS other_communities,
       1 - sum(n * n) / (sum(n) * sum(n)) AS participation
FROM spread GROUP BY vid, community HAVING other_communities > 0"""


def community_merge_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merge with the largest positive modularity gain for each community."""
    return quality.merge_gains(read_labelled_graph(spark, data_dir))


COMMUNITY_MERGE_GAINS_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_COMMUNITIES_CTE},
mergers AS (
    SELECT l.community, com AS partner, link, a.m, a.m * link - a.s_tot * b.s_tot AS numerator
    FROM community_links l JOIN communities a USING (community)
    JOIN communities b ON b.community = com),
picks AS (
    SELECT * FROM mergers WHERE numerator > 0
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY numerator DESC, partner DESC) = 1)
SELECT a.community, a.partner, a.link, 2 * a.numerator / (a.m * a.m) AS gain,
       b.partner = a.community AS mutual
FROM picks a JOIN picks b ON b.community = a.partner"""


def triangle_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and intra-community triangle counts and clustering coefficient per vertex."""
    return count_triangles(read_edges(spark, data_dir), read_labels(spark, data_dir))


TRIANGLE_COHESION_SQL = f"""
WITH {LABELLED_GRAPH_CTE},
rising AS (SELECT DISTINCT vid, nbr, com = community AS inside FROM labelled_arcs WHERE vid < nbr),
corners AS (
    SELECT unnest([a.vid, a.nbr, b.nbr]) AS vid, a.inside AND b.inside AS inside
    FROM rising a JOIN rising b ON b.vid = a.nbr
    SEMI JOIN rising c ON c.vid = a.vid AND c.nbr = b.nbr),
counted AS (SELECT vid, count(*) AS d FROM neighbors GROUP BY vid)
SELECT vid, community, count(inside) AS triangles, count(*) FILTER (inside) AS inner_triangles,
       2 * count(inside) / nullif(d * (d - 1), 0) AS clustering
FROM vertices LEFT JOIN counted USING (vid) LEFT JOIN corners USING (vid)
WHERE linked GROUP BY vid, community, d"""


def labelling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement (NMI and ARI) between the input labels and ``past_labels``."""
    past_labels = read_table(spark, data_dir, "past_labels")
    return comparison.agreement(read_labels(spark, data_dir), past_labels)


LABELLING_AGREEMENT_SQL = f"""
WITH {LABELS_CTE},
shared AS (
    SELECT l.community AS present, p.community AS past, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY l.community) AS a,
           count(*) OVER (PARTITION BY p.community) AS b,
           count(*) OVER (PARTITION BY l.community, p.community) AS t
    FROM labels l JOIN past_labels p USING (vid) WHERE p.community IS NOT NULL)
SELECT count(*) AS vertices, count(DISTINCT present) AS communities_now,
       count(DISTINCT past) AS communities_past,
       2 * sum(ln(t * n / (a * b))) / nullif(sum(ln(n / a) + ln(n / b)), 0) AS nmi,
       2 * (sum(t - 1) * sum(n - 1) - sum(a - 1) * sum(b - 1))
           / nullif(sum(a + b - 2) * sum(n - 1) - 2 * sum(a - 1) * sum(b - 1), 0) AS ari
FROM shared"""


def community_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each community in ``past_labels`` to its successor by member overlap, not by label."""
    past_labels = read_table(spark, data_dir, "past_labels")
    return comparison.successors(past_labels, read_labels(spark, data_dir))


COMMUNITY_DRIFT_SQL = f"""
WITH {LABELS_CTE}, {_SIZES_CTE},
past AS (SELECT community AS past_community, vid FROM past_labels WHERE community IS NOT NULL),
matches AS (
    SELECT *, count(*) OVER (PARTITION BY past_community) AS pieces
    FROM (SELECT past_community, community, size, count(*) AS shared
          FROM past JOIN labels USING (vid) JOIN sizes USING (community) GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY past_community ORDER BY shared DESC, community DESC) = 1)
SELECT past_community, past_size, coalesce(pieces, 0) AS pieces, community AS successor,
       coalesce(m.shared, 0) AS shared,
       coalesce(m.shared / (past_size + size - m.shared), 0) AS jaccard
FROM (SELECT past_community, count(*) AS past_size FROM past GROUP BY ALL)
LEFT JOIN matches m USING (past_community)"""


def community_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each community as continued, merged, split or new relative to ``past_labels``."""
    past_labels = read_table(spark, data_dir, "past_labels")
    return comparison.origins(past_labels, read_labels(spark, data_dir))


COMMUNITY_EVENTS_SQL = f"""
WITH {LABELS_CTE}, {_SIZES_CTE},
flows AS (
    SELECT l.community, p.community AS past,
           2 * count(*) > sum(count(*)) OVER (PARTITION BY p.community) AS most_of_past,
           2 * count(*) > sum(count(*)) OVER (PARTITION BY l.community) AS most_of_present
    FROM labels l JOIN past_labels p USING (vid) WHERE p.community IS NOT NULL GROUP BY 1, 2),
judged AS (
    SELECT community, size, count(*) FILTER (most_of_past) AS absorbed,
           max(past) FILTER (most_of_present) AS predecessor
    FROM sizes LEFT JOIN flows USING (community) GROUP BY ALL)
SELECT community, size,
       CASE WHEN absorbed > 1 THEN 'merged' WHEN absorbed = 1 THEN 'continued'
            WHEN predecessor IS NOT NULL THEN 'split' ELSE 'new' END AS event,
       absorbed, predecessor
FROM judged"""


def group_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching community by F1 score for each group in ``group_members``."""
    groups = read_table(spark, data_dir, "group_members")
    return comparison.match_groups(groups, read_labels(spark, data_dir))


GROUP_MATCH_SCORES_SQL = f"""
WITH {LABELS_CTE}, {_SIZES_CTE},
joined AS (SELECT DISTINCT group_id, vid FROM group_members WHERE vid IS NOT NULL),
clubs AS (SELECT group_id, count(*) AS members FROM joined GROUP BY ALL),
scored AS (
    SELECT group_id, community, count(*) AS shared, 2 * count(*) / (members + size) AS f1
    FROM joined JOIN clubs USING (group_id) JOIN labels USING (vid) JOIN sizes USING (community)
    GROUP BY group_id, community, members, size),
matches AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY f1 DESC, community DESC) = 1)
SELECT group_id, members, community, coalesce(shared, 0) AS shared, coalesce(f1, 0) AS f1
FROM clubs LEFT JOIN matches USING (group_id)"""


def community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's most frequent topic in ``vertex_topics``."""
    topics = read_table(spark, data_dir, "vertex_topics")
    return comparison.leading_topics(read_labels(spark, data_dir), topics)


COMMUNITY_TOPICS_SQL = f"""
WITH {LABELS_CTE},
votes AS (
    SELECT community, topic, count(*) AS n
    FROM labels JOIN vertex_topics USING (vid) WHERE topic IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, (sum(n) OVER (PARTITION BY community))::BIGINT AS labelled,
           sum(n) OVER (PARTITION BY topic) / sum(n) OVER () AS overall
    FROM votes)
SELECT community, labelled, topic, n / labelled AS purity, n / labelled / overall AS lift
FROM shares QUALIFY row_number() OVER (PARTITION BY community ORDER BY n DESC, topic) = 1"""


def absorb_small_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each community of under five vertices into its most strongly linked large community."""
    return quality.absorb_small(read_labelled_graph(spark, data_dir))


ABSORB_SMALL_COMMUNITIES_SQL = f"""
WITH {LABELLED_GRAPH_CTE}, {_COMMUNITIES_CTE},
hosts AS (
    SELECT l.community, com
    FROM community_links l JOIN communities a USING (community)
    JOIN communities b ON b.community = com
    WHERE link > 0 AND a.members < 5 AND b.members >= 5
    QUALIFY row_number() OVER (PARTITION BY l.community ORDER BY link DESC, com DESC) = 1)
SELECT vid, v.community AS old_community, coalesce(com, v.community) AS community
FROM vertices v LEFT JOIN hosts USING (community)"""


def split_disconnected_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each community into its connected components."""
    return split_communities(read_labelled_graph(spark, data_dir))


def approx_community_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external neighbours of each community."""
    return estimates.estimate_community_reach(
        read_edges(spark, data_dir), read_labels(spark, data_dir)
    )


def sampled_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standard modularity from a sample of the edges."""
    return estimates.sampled_modularity(
        read_edges(spark, data_dir), read_labels(spark, data_dir)
    )
