"""Approximate nearest neighbour search by Euclidean distance, using sharded projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so dense regions do not cause skew,
and a :class:`~kith.llm.forest.Forest` is built per shard. The index is a regular table that can be
saved. Queries run against each shard in blocks, and the per-shard top-k results are merged.

A row is excluded if its id is null, or its vector is null, all zero, or contains a null or
non-finite component. Only vectors of the same dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.forest import Forest, ForestSettings
from kith.llm.workers import prepare_workers
from kith.operators.joins import lookup
from kith.operators.ranking import top_per_group
from kith.runtime.scratch import materialize

_SHARD_KEYS = ["dimensions", "shard"]
_BLOCK_KEYS = ["dimensions", "part"]
_VALID_VECTOR_FILTER = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


def build_index(
    vectors: DataFrame,
    settings: ForestSettings = ForestSettings(),
    shard_values: int = 2**19,
) -> DataFrame:
    """Build a ``dimensions, shard, forest`` index from ``vec_id, embedding`` rows.

    Each shard holds about ``shard_values`` vector components. Rows are not deduplicated.
    """
    prepare_workers(vectors.sparkSession)

    def build_shard_index(rows: pa.Table) -> pa.Table:
        forest = Forest.build(
            rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), settings
        )
        shard_key = rows.select(["dimensions", "shard"]).slice(0, 1)
        return shard_key.append_column(
            "forest", pa.array([forest.to_bytes()], pa.binary())
        )

    sharded_df = _split_vectors(vectors, shard_values).withColumnRenamed(
        "part", "shard"
    )
    by_shard = _repartition_by_keys(sharded_df, *_SHARD_KEYS).groupBy(*_SHARD_KEYS)
    return materialize(
        by_shard.applyInArrow(
            build_shard_index, "dimensions int, shard long, forest binary"
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_values: int = 2**19,
    exact: bool = False,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query as ``query_id, rank, vec_id, score``.

    Queries are ``vec_id, embedding`` rows. The score is the distance in double precision, with ties
    broken by the smaller id. Self-matches by id are excluded, and queries with the same id share one
    ranking. If there are fewer than ``k`` candidates, all are returned. ``exact`` uses brute force.
    """
    prepare_workers(index.sparkSession)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest_bytes, block in zip(
                batch["forest"], batch["queries"], strict=True
            ):
                forest = Forest.from_bytes(forest_bytes.as_py())
                query_table = pa.table(block.values.flatten(), ["vec_id", "embedding"])
                yield _search_block(
                    _to_brute_force_index(forest) if exact else forest, query_table, k
                )

    queries_agg = F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    partitioned_df = _split_vectors(queries, block_values)
    blocks_df = materialize(partitioned_df.groupBy(*_BLOCK_KEYS).agg(queries_agg))
    # Pair up the keys first, then join forests and queries on well-distributed keys to avoid skew.
    pairs_df = index.select(*_SHARD_KEYS).join(
        blocks_df.select(*_BLOCK_KEYS), "dimensions"
    )
    pairs_df = _repartition_by_keys(
        pairs_df.join(blocks_df, _BLOCK_KEYS).join(index, _SHARD_KEYS), "shard", "part"
    )
    candidates_df = pairs_df.mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    top_k_df = top_per_group(candidates_df, "query_id", ["score", "vec_id"], k)
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


def measure_recall(index: DataFrame, queries: DataFrame, k: int = 10) -> float:
    """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    exact_df, approx_df = (
        nearest_neighbours(index, queries, k, exact=exact).select(*join_keys).distinct()
        for exact in (True, False)
    )
    hits_df = exact_df.join(approx_df.withColumn("hit", F.lit(1)), join_keys, "left")
    return hits_df.agg(F.expr("coalesce(try_divide(count(hit), count(*)), 1)")).first()[
        0
    ]


def _split_vectors(vectors: DataFrame, values_per_part: int) -> DataFrame:
    """Keep valid rows and add ``dimensions`` and a ``part`` of about ``values_per_part`` components."""
    valid_df = vectors.filter(_VALID_VECTOR_FILTER).selectExpr(
        "CAST(vec_id AS long) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )
    part_counts_df = valid_df.groupBy("dimensions").agg(
        F.ceil(F.sum("dimensions") / values_per_part).alias("parts")
    )
    part_id = F.pmod(F.xxhash64("vec_id"), "parts")
    return (
        lookup(valid_df, materialize(part_counts_df), "dimensions")
        .withColumn("part", part_id)
        .drop("parts")
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE does not coalesce small but costly partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _to_brute_force_index(forest: Forest) -> Forest:
    return replace(
        forest, normals=forest.normals[:1, :0], offsets=forest.offsets[:1, :0], budget=1
    )


def _search_block(forest: Forest, queries: pa.Table, k: int) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    query_rows = zip(
        _to_embedding_matrix(queries).astype(np.float64), query_ids, strict=True
    )
    neighbour_ids, distances = zip(
        *(forest.search(vector, k, query_id) for vector, query_id in query_rows),
        strict=True,
    )
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, list(map(len, neighbour_ids))),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(distances),
        }
    )
