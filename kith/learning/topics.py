"""Predict a vertex's topic from the topics declared by its neighbors and community.

The model scores (vertex, candidate topic) pairs, so its size is independent of the number of
topics. Candidates are the topics of the vertex's neighbors and its community's most common topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import sum_or_zero
from kith.learning.scorer import Scorer
from kith.operators.edges import arcs, endpoints, neighbor_pairs
from kith.operators.joins import lookup, lookup_endpoints
from kith.operators.labels import with_community
from kith.operators.ranking import top_per_group
from kith.runtime.scratch import release_scratch, materialize

FEATURES = ("leads_community", "community_share", "inner_share", "neighbor_share")


def predict_topics(
    edges: DataFrame, labels: DataFrame, declared_topics: DataFrame, model_path: str
) -> DataFrame:
    """Train on the ``vid, topic`` rows of ``declared_topics``, save the model and predict topics.

    Returns ``vid, topic, confidence`` for every endpoint without a declared topic.
    """
    known_topics = materialize(
        with_community(declared_topics.filter("topic IS NOT NULL"), labels)
    )
    features_df = materialize(_build_features(edges, labels, known_topics))
    release_scratch(known_topics)
    train_df = features_df.filter("declared IS NOT NULL").selectExpr(
        "*", "topic = declared AS label"
    )
    scorer = Scorer.fit(train_df, FEATURES)
    scorer.save(model_path)

    best = F.min(F.struct((-scorer.probability()).alias("doubt"), "topic"))
    return (
        features_df.filter("declared IS NULL")
        .groupBy("vid")
        .agg(best["topic"].alias("topic"), (-best["doubt"]).alias("confidence"))
    )


def _build_features(
    edges: DataFrame, labels: DataFrame, known_topics: DataFrame
) -> DataFrame:
    """Build features per endpoint and candidate ``topic``, along with its ``declared`` topic.

    A vertex's own declared topic is excluded from its features to avoid target leakage.
    """
    targets = known_topics.selectExpr("vid", "topic AS declared")
    vertices = materialize(
        with_community(endpoints(edges), labels).join(targets, "vid", "left")
    )
    votes = materialize(
        known_topics.groupBy("community", "topic").agg(F.count("*").alias("votes"))
    )

    neighbor_topics = (
        arcs(lookup_endpoints(neighbor_pairs(edges), vertices))
        .filter("nbr_declared IS NOT NULL")
        .withColumn("inner", F.col("community") == F.col("nbr_community"))
        .selectExpr(*vertices.columns, "nbr_declared AS topic", "inner")
    )
    candidates = materialize(
        neighbor_topics.unionByName(
            _leading_topic(vertices, votes), allowMissingColumns=True
        )
        .groupBy(*vertices.columns, "topic")
        .agg(
            F.count("inner").alias("neighbors"),
            F.count_if("inner").alias("inner_neighbors"),
            F.count("leads").alias("leads_community"),
        )
    )
    neighbor_totals = candidates.groupBy("vid").agg(
        F.sum("neighbors").alias("all_neighbors"),
        F.sum("inner_neighbors").alias("all_inner"),
    )
    vote_totals = votes.groupBy("community").agg(F.sum("votes").alias("all_votes"))
    counts = lookup(candidates, neighbor_totals, "vid")
    counts = lookup(counts, votes, ["community", "topic"], "left")
    counts = lookup(counts, vote_totals, "community", "left").fillna(
        0, ["votes", "all_votes"]
    )
    leave_one_out_votes = {
        "votes": F.expr("votes - int(topic <=> declared)"),
        "all_votes": F.expr("all_votes - int(declared IS NOT NULL)"),
    }
    # Add 1 to each denominator to shrink shares based on few observations toward zero.
    return counts.withColumns(leave_one_out_votes).selectExpr(
        "vid",
        "topic",
        "declared",
        "leads_community",
        "votes / (all_votes + 1) AS community_share",
        "inner_neighbors / (all_inner + 1) AS inner_share",
        "neighbors / (all_neighbors + 1) AS neighbor_share",
    )


def _leading_topic(vertices: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the most common topic among the other members of each vertex's community.

    Falls back to the most common topic overall if no other member declared one.
    """
    top_two = top_per_group(votes, "community", [F.desc("votes"), "topic"], 2)
    top_topics = top_two.groupBy("community").agg(
        F.collect_list(F.struct("votes", "topic")).alias("leaders")
    )

    def exclude_own_vote(candidate: Column) -> Column:
        own_vote = candidate["topic"].eqNullSafe(F.col("declared")).cast("int")
        negated_votes = own_vote - candidate["votes"]
        return F.struct(
            negated_votes.alias("against"), candidate["topic"].alias("topic")
        )

    community_best = F.array_min(F.transform("leaders", exclude_own_vote))
    totals = votes.groupBy("topic").agg((-sum_or_zero("votes")).alias("against"))
    fallback_topic = totals.agg(F.min(F.struct("against", "topic"))["topic"]).scalar()
    topic = F.when(community_best["against"] < 0, community_best["topic"]).otherwise(
        fallback_topic
    )
    return (
        lookup(vertices, top_topics, "community", "left")
        .select(*vertices.columns, topic.alias("topic"), F.lit(True).alias("leads"))
        .filter("topic IS NOT NULL")
    )


def topic_accuracy(predictions: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return one row with the count and ``accuracy`` of predictions that have a holdout label."""
    ground_truth = holdout_df.filter("topic IS NOT NULL").selectExpr(
        "vid", "topic AS truth"
    )
    return predictions.join(ground_truth, "vid").agg(
        F.count("*").alias("judged"), F.expr("avg(int(topic = truth)) AS accuracy")
    )
