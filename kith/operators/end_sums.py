"""Sum incident edge weights by vertex without building a hash table of all vertices.

As a graph grows, each task sees more distinct vertices, so map-side hash aggregation becomes less
effective and spills. Aggregating sorted chunks uses constant memory, and the sorted ids compress
to a few bytes each.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.arrays import sum_by_key
from kith.operators.edges import arcs
from kith.runtime.parcels import Inbox, Message, build_message_table, build_messages
from kith.runtime.settings import PARTITION_ROWS, limit, choose_partition_count
from kith.runtime.shipping import ship_package

SUM_COLUMNS = ("s_in", "arc_count", "absolute_degree")

# Fibonacci hashing: multiplying by 2**64 / golden ratio distributes ids of any stride evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def end_sums(edges: DataFrame, edge_count: int = 0) -> DataFrame:
    """Return partial sums of :data:`SUM_COLUMNS` for the caller to aggregate by ``vid``.

    ``edge_count`` is an upper bound on the number of edges, or 0 if unknown. If it exceeds the row
    limit for one task, most vertices get a single row; otherwise there is one row per edge endpoint.
    """
    spark, edges = edges.sparkSession, edges.select("src", "dst", "w")
    if edge_count <= limit(spark, PARTITION_ROWS) or any(
        t != "bigint" for _, t in edges.dtypes
    ):
        return _explode_endpoints(edges)
    ship_package(spark)
    # Rows with nulls or with weights whose sums could overflow stay in Spark, which detects both.
    max_weight = 2**61 // edge_count
    is_numpy_safe = F.expr(
        f"src IS NOT NULL AND dst IS NOT NULL AND w BETWEEN -{max_weight}L AND {max_weight}L"
    )
    buckets = choose_partition_count(spark, 4 * edge_count)
    sums = (
        build_message_table(
            edges.filter(is_numpy_safe), partial(_route_endpoint_sums, buckets)
        )
        .repartition(choose_partition_count(spark, edge_count), "to")
        .groupBy("to")
        .applyInArrow(
            _sum_bucket, ", ".join(f"{name} bigint" for name in ("vid", *SUM_COLUMNS))
        )
    )
    return sums.unionByName(
        _explode_endpoints(edges.filter(~is_numpy_safe | F.isnull("w")))
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return (
        arcs(edges)
        .selectExpr("vid", "w", "bigint(w IS NOT NULL)", "abs(w)")
        .toDF("vid", *SUM_COLUMNS)
    )


def _route_endpoint_sums(
    buckets: int, src: np.ndarray, dst: np.ndarray, w: np.ndarray
) -> list[Message]:
    w = np.r_[w, w]
    vid, *sums = sum_by_key(np.r_[src, dst], w, np.ones(len(w), np.int8), abs(w))
    bucket = (vid.view(np.uint64) * _HASH_MULTIPLIER >> 32) * buckets >> 32
    return build_messages("ends", bucket.view(np.int64), vid, *sums)


def _sum_bucket(bucket: pa.Table) -> pa.Table:
    inbox = Inbox(0, list(zip(*bucket.to_pydict().values(), strict=True)))
    return pa.table(
        sum_by_key(*inbox.read("ends", 1 + len(SUM_COLUMNS))[1:]), ["vid", *SUM_COLUMNS]
    )
