"""Ranking operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.operators.joins import lookup
from kith.runtime.scratch import materialize


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark applies a rank limit before the shuffle as well, so even a skewed group shuffles only
    ``limit`` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index, sorted by ``order_by``, which must have no ties.

    Each partition of a distributed sort numbers its own rows. Only the partition sizes, one row per
    partition, are shuffled to a single task to compute the offsets.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id().cast("long"),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy("_range").agg(
        F.count("*").alias("size"), F.min(index_col).alias("first")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_stats.select(
        "_range", (preceding_rows - F.col("first")).alias("_shift")
    )
    with_offsets = lookup(numbered, offsets, "_range")
    return with_offsets.select(
        *df.columns, (F.col(index_col) + F.col("_shift")).alias(index_col)
    )
