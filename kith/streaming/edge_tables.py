"""Streaming jobs that maintain the graph's edge and degree tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators.changes import additions
from kith.operators.edges import arcs
from kith.sources.edge_lists import (
    EdgeListFormat,
    select_valid_edges,
    parse_lines,
    select_rejected_lines,
)
from kith.sources.edge_store import EdgeStore
from kith.sources.keyed_table import SumTable, UpsertTable
from kith.streaming.job import StreamJob


def stream_lines(
    spark: SparkSession,
    path: str,
    line_sep: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the text files that arrive in a folder as a stream of ``file_name, line``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(path, lineSep=line_sep)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line")


class EdgeIngest(StreamJob):
    """Parse incoming edge list files and aggregate them into ``src, dst, w, line_count``."""

    def __init__(
        self, spark: SparkSession, folder: str, fmt: EdgeListFormat = EdgeListFormat()
    ):
        super().__init__(spark, folder)
        self._form = fmt
        edge_schema = "src bigint, dst bigint, w bigint, line_count bigint"
        self._edges = SumTable(spark, f"{folder}/edges", edge_schema, ["src", "dst"])
        quarantine_schema = (
            "file_name string, reason string, message string, line_count bigint"
        )
        keys = ["file_name", "reason", "message"]
        self._quarantine = SumTable(
            spark, f"{folder}/quarantine", quarantine_schema, keys
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream, self._form).withColumn("line_count", F.lit(1))

    def store(self, batch: str, batch_df: DataFrame) -> None:
        self._quarantine.add(batch, select_rejected_lines(batch_df))
        self._edges.add(batch, select_valid_edges(batch_df))

    def result(self) -> DataFrame:
        return self._edges.read()

    def quarantined(self) -> DataFrame:
        """Return each file's rejected lines with their occurrence counts."""
        return self._quarantine.read()


class LiveEdges(StreamJob):
    """Maintain the current edges from a feed of adds and drops that may arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = EdgeStore(spark, folder)

    def store(self, batch: str, batch_df: DataFrame) -> None:
        self._edges.apply(batch, batch_df)

    def result(self) -> DataFrame:
        return self._edges.edges()


class WeightedDegrees(StreamJob):
    """Track each vertex's weighted ``degree`` and first/last seen times from edge additions."""

    def __init__(
        self, spark: SparkSession, folder: str, redelivered_within: str | None = None
    ):
        super().__init__(spark, folder)
        self._redelivered_within = redelivered_within
        schema = "vid bigint, degree bigint, first_seen timestamp, last_seen timestamp"
        self._degrees = UpsertTable(spark, f"{folder}/degrees", schema, ["vid"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            arcs(additions(stream, self._redelivered_within))
            .groupBy("vid")
            .agg(
                F.sum("w").alias("degree"),
                F.min("changed_at").alias("first_seen"),
                F.max("changed_at").alias("last_seen"),
            )
        )

    def store(self, batch: str, batch_df: DataFrame) -> None:
        self._degrees.upsert(batch, batch_df)

    def result(self) -> DataFrame:
        return self._degrees.read()
