"""Streaming jobs that analyze a change feed's edge additions using static community labels."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.measures import plain_modularity
from kith.functions.periods import utc_day, utc_hour
from kith.operators.changes import additions
from kith.operators.edges import arcs, endpoints
from kith.operators.joins import lookup, lookup_endpoints
from kith.operators.labels import with_endpoint_communities
from kith.sources.keyed_table import SumTable, UpsertTable
from kith.streaming.job import StreamJob


class _LabelledJob(StreamJob):
    """Look up labels per micro-batch, as a stream-static join would shuffle them all each time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: DataFrame,
        redelivered_within: str | None = None,
    ):
        super().__init__(spark, folder)
        self._labels = labels.select("vid", "community")
        self._redelivered_within = redelivered_within

    def transform(self, stream: DataFrame) -> DataFrame:
        return additions(stream, self._redelivered_within)

    def _labels_of(self, edges: DataFrame) -> DataFrame:
        return lookup(self._labels, endpoints(edges), "vid", "left_semi")


class CommunityTraffic(_LabelledJob):
    """Aggregate the edge weight added within and between communities per UTC hour."""

    @cached_property
    def _hours(self) -> SumTable:
        schema = (
            "window_start timestamp, low_community bigint, high_community bigint,"
            " w bigint, additions bigint"
        )
        keys = ["window_start", "low_community", "high_community"]
        return SumTable(self.spark, f"{self.folder}/hours", schema, keys)

    def store(self, batch: str, batch_df: DataFrame) -> None:
        traffic = with_endpoint_communities(batch_df, self._labels_of(batch_df)).select(
            utc_hour("changed_at").alias("window_start"),
            F.least("src_community", "dst_community").alias("low_community"),
            F.greatest("src_community", "dst_community").alias("high_community"),
            "w",
            F.lit(1).alias("additions"),
        )
        self._hours.add(batch, traffic)

    def result(self) -> DataFrame:
        return self._hours.read()


class DailyModularity(_LabelledJob):
    """Track the standard modularity of the labels over the edges added in each UTC day.

    A declining ``q_full`` indicates that community detection should be rerun.
    """

    @cached_property
    def _sums(self) -> SumTable:
        schema = "day date, community bigint, degree bigint, inner_degree bigint"
        return SumTable(self.spark, f"{self.folder}/sums", schema, ["day", "community"])

    @cached_property
    def _scores(self) -> UpsertTable:
        schema = "day date, graph_weight bigint, inner_weight bigint, q_full double"
        return UpsertTable(self.spark, f"{self.folder}/scores", schema, ["day"])

    def store(self, batch: str, batch_df: DataFrame) -> None:
        edges = batch_df.withColumn("day", utc_day("changed_at"))
        degrees = arcs(
            with_endpoint_communities(edges, self._labels_of(batch_df))
        ).selectExpr(
            "day",
            "community",
            "w AS degree",
            "if(community = nbr_community, w, 0) AS inner_degree",
        )
        self._sums.add(batch, degrees)

        scores = (
            self._sums.rows_for(edges.select("day"))
            .groupBy("day")
            .agg(
                F.sum("degree").alias("graph_weight"),
                F.expr("sum(inner_degree) DIV 2 AS inner_weight"),
                plain_modularity(F.col("inner_degree"), F.col("degree")).alias(
                    "q_full"
                ),
            )
        )
        self._scores.upsert(batch, scores)

    def result(self) -> DataFrame:
        return self._scores.read()


class NewcomerAssignment(_LabelledJob):
    """Assign each unlabelled vertex to the community with the highest ``link`` weight.

    Only positive links to labelled vertices are considered, and the largest label breaks ties. A
    vertex with no such link stays in a singleton community with a link weight of 0.
    """

    _LINK = "vid bigint, community bigint, link bigint"

    @cached_property
    def _links(self) -> SumTable:
        return SumTable(
            self.spark, f"{self.folder}/links", self._LINK, ["vid", "community"]
        )

    @cached_property
    def _assignments(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/assignments", self._LINK, ["vid"]
        )

    def store(self, batch: str, batch_df: DataFrame) -> None:
        unlabelled_arcs = arcs(
            lookup_endpoints(batch_df, self._labels_of(batch_df), "left")
        ).filter("community IS NULL")
        links = unlabelled_arcs.selectExpr(
            "vid",
            "coalesce(nbr_community, vid) AS community",
            "if(nbr_community IS NULL, 0, w) AS link",
        )
        self._links.add(batch, links)

        batch_vids = endpoints(batch_df)
        best_link = F.max(F.when(F.col("link") > 0, F.struct("link", "community")))
        labels = (
            self._links.rows_for(batch_vids)
            .groupBy("vid")
            .agg(
                F.coalesce(best_link["community"], "vid").alias("community"),
                F.coalesce(best_link["link"], F.lit(0)).alias("link"),
            )
        )
        updates = labels.join(
            self._assignments.rows_for(batch_vids), labels.columns, "left_anti"
        )
        self._assignments.upsert(batch, updates)

    def result(self) -> DataFrame:
        return self._assignments.read()
