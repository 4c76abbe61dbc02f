"""Size limits read from the Spark session, and temporary configuration overrides."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.kith.broadcastBytes"
DRIVER_VERTICES = "spark.kith.driverVertices"
PARTITION_ROWS = "spark.kith.partitionRows"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULTS = {
    BROADCAST_BYTES: 64 * 2**20,
    DRIVER_VERTICES: 50_000,
    PARTITION_ROWS: 2_000_000,
}
_HASH_ENTRY_BYTES = 32
_MIN_ROWS_PER_TASK = 25_000
# Approximate compressed size of a row of two ids in a Parquet or shuffle file.
_STORED_ROW_BYTES = 8


def limit(spark: SparkSession, key: str) -> int:
    """Read a size limit from the session configuration, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def fits_broadcast(spark: SparkSession, num_rows: int, columns: int) -> bool:
    """Return whether broadcast joins are enabled and a numeric table of this size fits the limit."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return fits_hash_table(spark, num_rows, columns)


def fits_hash_table(spark: SparkSession, num_rows: int, columns: int) -> bool:
    """Return whether a numeric table of this size fits in a join's in-memory hash table."""
    return num_rows * (8 * columns + _HASH_ENTRY_BYTES) <= limit(spark, BROADCAST_BYTES)


def choose_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count that caps rows per task and uses as many cores as the data warrants."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(num_rows / limit(spark, PARTITION_ROWS)))


def limit_task_size(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    """Size scan and shuffle partitions for ``num_rows`` narrow rows within a ``with`` block.

    Spark sizes tasks by compressed bytes, but rows of a few ids are ten times larger in a hash table.
    """
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = limit(spark, PARTITION_ROWS) * _STORED_ROW_BYTES
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: min(as_bytes(spark.conf.get(key)), task_bytes) for key in size_keys
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), choose_partition_count(spark, num_rows)
    )
    return overridden(spark, {key: str(value) for key, value in settings.items()})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
