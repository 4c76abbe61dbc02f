"""Size-balanced sharding of indivisible groups by largest differencing (Karmarkar and Karp, 1982).

Each group starts as its own partial partition. The two partitions with the greatest spread between
their largest and smallest shard are merged, pairing largest with smallest, until one remains.

To bound the number of groups per task, groups are hashed into buckets. Differencing reduces each
bucket to one *bundle* per shard, and the bundles become the groups of the next level. One bucket
is passed through unmerged, so the final level has small items to balance out the large ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.expressions import or_empty
from kith.llm.frames import unnest_columns, with_running_total
from kith.llm.workers import prepare_workers
from kith.operators.joins import lookup
from kith.runtime.scratch import release_scratch, materialize, materialize_with_metrics


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    keep_columns: Sequence[Column | str] = ("*",),
    row_overhead: int = 16,
    bucket_size: int = 8192,
) -> DataFrame:
    """Assign ``doc_id, text`` rows to shards and return ``keep_columns`` plus ``size, shard, slot``.

    The size is the text's UTF-8 byte length plus ``row_overhead``. Identical texts share a shard,
    with null treated as empty. A group larger than the average shard gets its own shard; with fewer
    groups than shards, some stay empty. Slots start at 0 in each shard and follow a deterministic
    pseudo-random order, and duplicate rows each get their own. Omit the text from ``keep_columns``
    to avoid shuffling it.
    """
    if num_shards < 1 or bucket_size < 4 * num_shards:
        raise ValueError(
            "there must be a shard, and a lot must hold four groups for each"
        )
    prepare_workers(docs.sparkSession)
    text = or_empty("text")
    # A hash collision only puts two texts in the same shard, so 64 bits are enough at any scale.
    hashed_df = materialize(
        docs.select(
            F.struct(*keep_columns).alias("row"),
            "doc_id",
            F.xxhash64(text).alias("item"),
            (F.octet_length(text).cast("long") + row_overhead).alias("size"),
        )
    )
    assignments_df = _assign_shards(
        hashed_df.groupBy("item").agg(F.sum("size").alias("size")),
        num_shards,
        bucket_size,
    )
    sharded_df = materialize(lookup(hashed_df, assignments_df, "item"))
    release_scratch(hashed_df, assignments_df)
    numbered_df = with_running_total(
        sharded_df, "shard", ["doc_id", "item"], F.lit(1), "slot"
    )
    return unnest_columns(numbered_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by shard. Each file holds a sorted range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def difference(sizes: Sequence[int], num_shards: int) -> list[int]:
    """Return each item's shard using the largest differencing method; shard 0 is the largest."""
    # A partial partition lists its non-empty shards, largest first, as (total size, root item).
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges: list[tuple[int, int]] = []
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(0, len(left) + len(right) - num_shards)
        merged = left[: len(left) - overlap] + right[: len(right) - overlap]
        for (left_size, root), (right_size, child) in zip(
            left[len(left) - overlap :], reversed(right)
        ):
            merged.append((left_size + right_size, root))
            merges.append((child, root))
        merged.sort(reverse=True)
        min_size = merged[-1][0] if len(merged) == num_shards else 0
        heapq.heappush(heap, (min_size - merged[0][0], partition_id, merged))

    shard_ids = [0] * len(sizes)
    for shard, (_, root) in enumerate(heap[0][2] if heap else ()):
        shard_ids[root] = shard
    for child, root in reversed(merges):
        shard_ids[child] = shard_ids[root]
    return shard_ids


def _assign_shards(
    items: DataFrame, num_shards: int, bucket_size: int, level: int = 0
) -> DataFrame:
    """Recursively assign ``item, size`` rows to shards and return ``item, shard``."""

    def shard_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        shard_ids = difference(bucket["size"].to_pylist(), num_shards)
        return bucket.append_column("shard", pa.array(shard_ids, pa.int32()))

    items, metrics = materialize_with_metrics(items, items=F.count("*"))
    num_buckets = (
        1
        if metrics["items"] <= 2 * bucket_size
        else math.ceil(metrics["items"] / bucket_size)
    )
    bucketed_df = items.withColumn(
        "lot", F.expr(f"pmod(xxhash64(item, {level}), {num_buckets})")
    )
    num_partitions = min(
        num_buckets, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_bucket = bucketed_df.repartition(num_partitions, "lot").groupBy("lot")
    bucket_shards_df = materialize(
        by_bucket.applyInArrow(
            shard_bucket, "item long, size long, lot long, shard int"
        )
    )
    release_scratch(items)
    if num_buckets == 1:
        return bucket_shards_df.select("item", "shard")

    bundle_expr = f"if(lot = 0, item, xxhash64(lot, shard, {level})) AS bundle"
    bundled_df = bucket_shards_df.selectExpr("item", "size", bundle_expr)
    bundle_sizes_df = bundled_df.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("size").alias("size")
    )
    bundle_shards_df = _assign_shards(
        bundle_sizes_df, num_shards, bucket_size, level + 1
    )
    joined_df = lookup(
        bundled_df, bundle_shards_df.withColumnRenamed("item", "bundle"), "bundle"
    )
    assignments_df = materialize(joined_df.select("item", "shard"))
    release_scratch(bucket_shards_df, bundle_shards_df)
    return assignments_df
