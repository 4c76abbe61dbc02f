"""Cached adjacency layouts for repeatedly joining arcs with changing vertex values.

Every iterative job here has the same step: each vertex reads a few values of its neighbours and
aggregates them. The arcs are by far the larger side of that join, so they are partitioned and
cached once, and the values are broadcast or shuffled to them. The layout depends on graph size:

* :class:`BroadcastAdjacency` if the values fit the broadcast limit and no hub would cause a
  straggler task. Arcs are partitioned by ``vid``, and a step shuffles no arcs.
* :class:`SlicedAdjacency` for any size. Arcs are partitioned by ``nbr``, hubs are salted into
  slices, and a step shuffles at most one narrow row per arc. Values that have nearly converged
  can be cached with the arcs (pinned), after which steps shuffle no arcs.

A vertex usually needs its own values too. Jobs add a self-arc to each vertex, which avoids a
second join in every step and keeps isolated vertices in the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.operators.graph import Graph
from kith.operators.joins import lookup
from kith.runtime.scratch import (
    checkpoint,
    release_scratch,
    materialize,
    materialize_with_metrics,
)
from kith.runtime.settings import (
    PARTITION_ROWS,
    SHUFFLE_CLEANUP,
    fits_broadcast,
    fits_hash_table,
    limit,
    overridden,
    choose_partition_count,
)

Update = Callable[[DataFrame], DataFrame]
SlicedStep = Callable[..., DataFrame]

_SLICES_PER_PARTITION = 8
_STEPS_PER_PLAN = 4

# A loop plans the same step many times. These settings reuse generated classes across steps, and
# skip constraint propagation and verbose plan descriptions.
_LOOP_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Keep shuffle files to recompute lost cache partitions. Compressing ids is slow and ineffective.
_CACHE_SETTINGS = {
    SHUFFLE_CLEANUP: "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# With known sizes and no skewed keys, adaptive query execution only adds overhead to each step.
STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.broadcastTimeout": "-1",
}


def with_self_arcs(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add an arc from each vertex to itself; columns missing from either input are null."""
    return arcs.unionByName(
        vertices.withColumn("nbr", F.col("vid")), allowMissingColumns=True
    )


class Adjacency(ABC):
    """Cached ``vid, nbr, ...`` rows, and the saved vertex values of the latest step.

    The cache keeps its lineage, so Spark can recompute the partitions of a lost executor.
    """

    def __init__(self, settings: Mapping[str, str]):
        self.settings = settings
        self._cached: list[DataFrame] = []
        self._saved: list[DataFrame] = []

    @abstractmethod
    def step(self, values: DataFrame, update: Update) -> DataFrame:
        """Join each arc with the ``values`` of its ``nbr`` and aggregate with ``update``.

        Every grouping in ``update`` must include ``vid`` as a key. Arcs whose ``nbr`` has no
        values are dropped by the join.
        """

    @abstractmethod
    def with_group_totals(
        self, values: DataFrame, group: str, **totals: Column
    ) -> DataFrame:
        """Add the ``totals`` aggregates, computed per ``group``, to each vertex."""

    @abstractmethod
    def relay(self, values: DataFrame) -> DataFrame:
        """Finish a step whose values are read only by the next :meth:`step`."""

    def settle(self, values: DataFrame) -> DataFrame:
        """Finish a step by saving its values and releasing those of all earlier steps."""
        saved = self._save(values)
        release_scratch(*self._saved)
        self._saved = [saved]
        return saved

    def close(self) -> None:
        """Unpersist the cached arcs and release the saved values."""
        for df in self._cached:
            df.unpersist()
        release_scratch(*self._saved)

    @abstractmethod
    def _save(self, values: DataFrame) -> DataFrame:
        """Write a DataFrame with at most one row per vertex to shared storage."""

    def _cache(
        self, rows: DataFrame, partitions: int, *keys: str, ordered: bool = True
    ) -> DataFrame:
        partitioned = rows.repartition(partitions, *keys)
        cached = (
            partitioned.sortWithinPartitions(*keys) if ordered else partitioned
        ).persist()
        self._cached.append(cached)
        # Spark uses the partitioning of a cached table only after the cache is materialized.
        cached.count()
        return cached


class BroadcastAdjacency(Adjacency):
    """Layout for a graph with few enough vertices to broadcast their values.

    The vertex count also bounds the size of any group, so a single task can aggregate one.
    """

    def __init__(self, rows: DataFrame, partitions: int):
        super().__init__(
            {**STATIC_PLAN_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
        )
        self._rows = self._cache(rows, partitions, "vid")
        self._unsaved_steps = 0

    def step(self, values: DataFrame, update: Update) -> DataFrame:
        return update(
            self._rows.join(F.broadcast(values.withColumnRenamed("vid", "nbr")), "nbr")
        )

    def with_group_totals(
        self, values: DataFrame, group: str, **totals: Column
    ) -> DataFrame:
        group_window = Window.partitionBy(group)
        return values.withColumns(
            {name: total.over(group_window) for name, total in totals.items()}
        )

    def relay(self, values: DataFrame) -> DataFrame:
        # The next broadcast computes the values once anyway; checkpointing only truncates the plan.
        self._unsaved_steps += 1
        return values if self._unsaved_steps < _STEPS_PER_PLAN else self.settle(values)

    def _save(self, values: DataFrame) -> DataFrame:
        self._unsaved_steps = 0
        return checkpoint(values)


class SlicedAdjacency(Adjacency):
    """Layout for a graph of any size and skew.

    A hub is a vertex with more arcs than fit in a slice, a fraction of a partition. It would be a
    hot key in both the join and the aggregation of a step, so both are split:

    * Arcs whose ``nbr`` is a hub are salted across as many slices as needed, and the hub's values
      are replicated to each slice.
    * Arcs whose ``vid`` is a hub are aggregated map-side, and only partial results are shuffled.

    The joined arcs of any other vertex are shuffled once, to the task that runs all its aggregations.
    """

    def __init__(
        self, rows: DataFrame, graph: Graph, partitions: int, value_columns: int | None
    ):
        # Every step materializes its result, so its shuffle files can be deleted immediately.
        settings = {
            "spark.sql.shuffle.partitions": str(partitions),
            SHUFFLE_CLEANUP: "true",
        }
        super().__init__(settings)
        self._partitions = partitions
        total_arcs = graph.arc_count + graph.vertex_count
        arcs_per_slice = total_arcs // (partitions * _SLICES_PER_PARTITION) + 1
        slice_count = (
            F.ceil((F.col("arc_count") + 1) / arcs_per_slice)
            .cast("int")
            .alias("slices")
        )
        self._hubs, metrics = materialize_with_metrics(
            graph.vertices.select(F.col("vid").alias("hub"), slice_count).filter(
                "slices > 1"
            ),
            hubs=F.count("*"),
        )
        self._has_hubs = metrics["hubs"] > 0
        salted = self._with_slice(rows, F.pmod(F.hash("vid"), "slices"))
        flagged = self._join_hubs(salted, "vid", "left").selectExpr(
            *salted.columns, "hub IS NOT NULL AS of_hub"
        )
        use_hash_join = value_columns is not None and fits_hash_table(
            rows.sparkSession, graph.vertex_count // partitions, value_columns
        )
        self._join = "shuffle_hash" if use_hash_join else "merge"
        with overridden(rows.sparkSession, settings | _CACHE_SETTINGS):
            cached = self._cache(
                flagged, partitions, "nbr", "slice", ordered=not use_hash_join
            )
        predicates = ("NOT of_hub", "of_hub") if self._has_hubs else ("true",)
        self._parts = [
            cached.filter(predicate).drop("of_hub") for predicate in predicates
        ]

    def hubs_among(self, vertices: DataFrame) -> DataFrame | None:
        """Return the rows whose ``vid`` is a hub, or None if the graph has no hubs."""
        return self._join_hubs(vertices, "vid", "left_semi") if self._has_hubs else None

    def _join_hubs(self, rows: DataFrame, join_key: str, how: str) -> DataFrame:
        # Safe to broadcast: there are fewer hubs than slices, and slices per partition are fixed.
        return rows.join(F.broadcast(self._hubs), F.col(join_key) == F.col("hub"), how)

    def _with_slice(self, rows: DataFrame, slice_expr: Column) -> DataFrame:
        with_slice_counts = self._join_hubs(rows, "nbr", "left").fillna(1, "slices")
        return with_slice_counts.select(*rows.columns, slice_expr.alias("slice"))

    def _seen(self, values: DataFrame) -> list[DataFrame]:
        """Return non-hub arcs, then any hub arcs, joined with the values of their ``nbr``."""
        all_slices = F.expr("explode(sequence(0, slices - 1))")
        replicated = self._with_slice(
            values.withColumnRenamed("vid", "nbr"), all_slices
        )
        return [
            arcs.join(replicated.hint(self._join), ["nbr", "slice"])
            for arcs in self._parts
        ]

    def step(
        self, values: DataFrame, update: Update | None, of_hubs: Update | None = None
    ) -> DataFrame:
        """Run a step, using ``of_hubs`` for hubs if given. Skip non-hubs if ``update`` is None."""
        non_hub_arcs, *hub_parts = self._seen(values)
        return _apply_update(
            [non_hub_arcs.repartition("vid"), *hub_parts], update, of_hubs
        )

    @contextmanager
    def pinned(
        self,
        values: DataFrame,
        pack: Update = lambda rows: rows.sortWithinPartitions("vid"),
        pack_hubs: Update = lambda rows: rows,
    ) -> Iterator[SlicedStep]:
        """Cache the arcs joined with ``values``, and yield a :meth:`step` bound to those values.

        The bound step shuffles only the partial aggregates of hubs, and receives the arcs as
        transformed by ``pack`` and ``pack_hubs``. ``values`` must stay readable throughout the
        ``with`` block, so that Spark can recompute lost partitions.
        """
        non_hub_arcs, *hub_parts = (arcs.drop("slice") for arcs in self._seen(values))
        parts = [
            pack(non_hub_arcs.repartition(self._partitions, "vid")),
            *map(pack_hubs, hub_parts),
        ]
        try:
            with overridden(values.sparkSession, _CACHE_SETTINGS):
                for df in parts:
                    df.persist().count()
            yield partial(_apply_update, parts)
        finally:
            for df in parts:
                df.unpersist()

    def with_group_totals(
        self, values: DataFrame, group: str, **totals: Column
    ) -> DataFrame:
        saved = self.settle(values)
        aggregates = [total.alias(name) for name, total in totals.items()]
        return lookup(saved, saved.groupBy(group).agg(*aggregates), group)

    def relay(self, values: DataFrame) -> DataFrame:
        return self.settle(values)

    def _save(self, values: DataFrame) -> DataFrame:
        return materialize(values)

    def close(self) -> None:
        super().close()
        release_scratch(self._hubs)


def _apply_update(
    parts: list[DataFrame], update: Update | None, of_hubs: Update | None = None
) -> DataFrame:
    updates = zip(parts, (update, of_hubs or update), strict=False)
    results = [update_fn(arcs) for arcs, update_fn in updates if update_fn]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


@contextmanager
def lay_out(
    rows: DataFrame,
    graph: Graph,
    value_columns: int | None,
    partitions: int | None = None,
    sliced: bool = False,
) -> Iterator[Adjacency]:
    """Partition and cache the arcs of ``graph`` for the duration of a ``with`` block.

    ``rows`` must have parallel edges merged. ``value_columns`` is the number of value columns that
    the steps will read, or None if the value rows per vertex are unbounded. Results needed after
    the block must be materialized inside it. ``sliced`` forces the sliced layout.
    """
    spark = rows.sparkSession
    partitions = partitions or choose_partition_count(
        spark, graph.arc_count + graph.vertex_count
    )
    if (
        value_columns
        and not sliced
        and _can_broadcast(graph, value_columns, partitions)
    ):
        adjacency: Adjacency = BroadcastAdjacency(rows, partitions)
    else:
        adjacency = SlicedAdjacency(rows, graph, partitions, value_columns)
    try:
        with overridden(spark, {**_LOOP_SETTINGS, **adjacency.settings}):
            yield adjacency
    finally:
        adjacency.close()


def is_small(graph: Graph, value_columns: int, partitions: int | None = None) -> bool:
    """Return whether a graph can be broadcast and has too few arcs to benefit from packing."""
    spark = graph.vertices.sparkSession
    row_count = graph.arc_count + graph.vertex_count
    return row_count <= limit(spark, PARTITION_ROWS) and _can_broadcast(
        graph, value_columns, partitions or choose_partition_count(spark, row_count)
    )


def _can_broadcast(graph: Graph, value_columns: int, partitions: int) -> bool:
    spark = graph.vertices.sparkSession
    return fits_broadcast(spark, graph.vertex_count, value_columns) and _is_balanced(
        graph, partitions
    )


def _is_balanced(graph: Graph, partitions: int) -> bool:
    """Return whether every vertex's arcs fit in half a partition or are too few to cause skew."""
    negligible_arcs = (
        limit(graph.vertices.sparkSession, PARTITION_ROWS) // _SLICES_PER_PARTITION
    )
    max_merged_arcs = min(graph.most_arcs, graph.vertex_count)
    return max_merged_arcs <= max(graph.arc_count // (2 * partitions), negligible_arcs)
