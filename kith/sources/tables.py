"""Readers for a data directory with one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators.edges import with_default_weight
from kith.operators.graph import Graph


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``graph_edges``, defaulting missing weights to 1."""
    return with_default_weight(read_table(spark, data_dir, "graph_edges")).select(
        "src", "dst", "w"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vertex_states``, the community labels supplied with the edges."""
    return read_table(spark, data_dir, "vertex_states").select(
        "vid", "community", "weight_in"
    )


def read_graph(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> Graph:
    """Build a graph from ``graph_edges``; ``labels`` defaults to singleton communities."""
    edges = read_edges(spark, data_dir)
    return Graph.from_edges(edges, labels, edges.count())


def read_labelled_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from ``graph_edges`` with the labels in ``vertex_states``."""
    return read_graph(spark, data_dir, read_labels(spark, data_dir))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table from a data directory as a file stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # File streams need a directory or a glob. The braces form a glob that also matches one file.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
