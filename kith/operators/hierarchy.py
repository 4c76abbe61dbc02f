"""Traverse the community hierarchy, where a community at one level is a vertex at the next."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.joins import lookup
from kith.runtime.scratch import materialize

_JOINS_PER_PLAN = 8


def union_levels(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the per-level tables, adding a zero-based ``level`` column."""
    tables_with_level = [
        table.select(F.lit(n).alias("level"), "*") for n, table in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, tables_with_level)


def label_paths(levels: Sequence[DataFrame]) -> DataFrame:
    """Build the ``path`` of labels from each first-level ``vid`` to its highest known ancestor.

    Each level has the columns ``vid, community``. The joins run top-down, so the large bottom
    level is joined only once.
    """
    paths = levels[-1].select("vid", F.array("community").alias("path"))
    for join_count, level in enumerate(reversed(levels[:-1]), start=1):
        parent_paths = paths.withColumnRenamed("vid", "community")
        ancestors = F.coalesce("path", F.array().cast("array<bigint>"))
        paths = lookup(
            level.select("vid", "community"), parent_paths, "community", "left"
        ).select("vid", F.concat(F.array("community"), ancestors).alias("path"))
        if join_count % _JOINS_PER_PLAN == 0:
            paths = materialize(paths)
    return paths


def _level_span(records: DataFrame) -> tuple[int, int | None]:
    """Return the number of contiguous levels starting at 0, and the maximum level overall."""
    levels = records.select("level").distinct()
    successor_flags = levels.selectExpr("level - 1 AS level", "true AS followed")
    min_level, first_gap, max_level = (
        levels.join(successor_flags, "level", "left")
        .selectExpr("min(level)", "min(if(followed, NULL, level + 1))", "max(level)")
        .first()
    )
    return (first_gap if min_level == 0 else 0), max_level


def top_communities(records: DataFrame) -> DataFrame:
    """Trace each level-0 vertex up through ``level, vid, community`` until a record is missing.

    ``community`` is the last label found and ``last_level`` is its level. ``complete`` indicates
    whether that is the highest level.
    """
    records = materialize(records.select("level", "vid", "community"))
    contiguous_levels, max_level = _level_span(records)
    paths = label_paths(
        [records.filter(F.col("level") == n) for n in range(max(contiguous_levels, 1))]
    )
    last_level = F.size("path") - 1
    return paths.select(
        "vid",
        F.element_at("path", -1).alias("community"),
        last_level.alias("last_level"),
        (last_level == max_level).alias("complete"),
    )


def community_tree(records: DataFrame) -> DataFrame:
    """Aggregate ``level, vid, community`` records into one row per level and community.

    ``children`` counts the community's vertices, ``leaves`` counts its level-0 descendants, and
    ``parent`` is its label at the next level.
    """
    records = materialize(records.select("level", "vid", "community"))
    contiguous_levels, _ = _level_span(records)
    level = F.col("level")
    node_keys = ["level", "community"]

    # A level-0 vertex is one leaf; any other inherits the leaf count of the community it represents.
    members = records.filter(level == 0).withColumn("leaves", F.lit(1))
    counts_by_level = []
    for next_level in range(1, max(contiguous_levels, 1) + 1):
        leaf_counts = materialize(
            members.groupBy(*node_keys).agg(F.sum("leaves").alias("leaves"))
        )
        counts_by_level.append(leaf_counts)
        vertex_leaf_counts = leaf_counts.selectExpr("community AS vid", "leaves")
        members = records.filter(level == next_level).join(vertex_leaf_counts, "vid")

    parents = records.filter(level > 0).selectExpr(
        "level - 1 AS level", "vid AS community", "community AS parent"
    )
    return (
        records.groupBy(*node_keys)
        .agg(F.count("*").alias("children"))
        .join(reduce(DataFrame.unionByName, counts_by_level), node_keys, "left")
        .fillna(0, "leaves")
        .join(parents, node_keys, "left")
    )
