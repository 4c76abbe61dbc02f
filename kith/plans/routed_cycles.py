"""Move cycles for large graphs that route each update only to the partitions that need it.

The arcs are range-partitioned by vertex once and never reshuffled. Each cycle is one job with two
shuffles: the first sends moves to the partitions that hold the moved vertices' neighbours or
aggregate their community totals, and the second sends updated totals to the partitions that
reference them. Only counters are collected to the driver.

No single task holds all arcs of a hub (a high-degree vertex). Its neighbours send their moves to
the affected communities, and each community range proposes its best candidate for the hub.

A vertex is rescored only if it or a neighbour has moved, or if totals have changed enough to exceed
its score margin. All other vertices provably cannot move, so the result matches a full rescore.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.arrays import distinct
from kith.operators import range_moves
from kith.operators.graph import Graph
from kith.operators.moves import Direction
from kith.operators.range_moves import (
    LINK_COLUMNS,
    MEMBER_COLUMNS,
    RANGE_RECORD_COLUMNS,
    Ranges,
)
from kith.runtime.parcels import (
    SuperstepResult,
    collect_counters,
    shuffle_table_messages,
    shuffle_messages,
    run_superstep,
)
from kith.runtime.scratch import checkpoint_partitions
from kith.runtime.settings import (
    DRIVER_VERTICES,
    PARTITION_ROWS,
    limit,
    choose_partition_count,
)
from kith.runtime.shipping import ship_package

_FEW_PARTITIONS = 3
# Number of array-packed arcs that use as much memory as one hash table row.
_ARCS_PER_ROW = 2
_SAMPLES_PER_PARTITION = 400
# A vertex is a hub if its arcs would fill more than this fraction of a partition.
_HUB_THRESHOLD_FRACTION = 1 / 8
_CYCLES_PER_CHECKPOINT = 24


def needs_routing(graph: Graph, partitions: int | None = None) -> bool:
    """Return whether the graph is too large to broadcast its moves through the driver."""
    rows = graph.arc_count + graph.vertex_count
    spark = graph.vertices.sparkSession
    required_partitions = math.ceil(rows / limit(spark, PARTITION_ROWS))
    exceeds_driver_limit = graph.vertex_count > limit(spark, DRIVER_VERTICES)
    return (
        exceeds_driver_limit
        or min(required_partitions, partitions or required_partitions) > _FEW_PARTITIONS
    )


class RoutedCycles:
    """Run routed move cycles and maintain a level's community assignment between them.

    ``members`` has the bigint columns in :data:`~kith.operators.range_moves.MEMBER_COLUMNS` plus
    ``arc_count``; ``m`` is the graph weight used to score a vertex. Parallel edges are allowed.
    Vertices whose ``part`` is in ``frozen_parts`` never move. With ``zero_first_totals``, the first
    cycle treats every community total as 0.

    ``standings`` records the ``communities``, ``squared_totals`` and ``inner_weight`` of each
    assignment, starting with the initial one. Each entry is only appended once the next cycle or
    :meth:`records` has processed that assignment.
    """

    def __init__(
        self,
        graph: Graph,
        members: DataFrame,
        frozen_parts: Collection[int] = (),
        partitions: int | None = None,
        zero_first_totals: bool = False,
    ):
        self._spark = spark = members.sparkSession
        ship_package(spark)
        self.standings: list[dict[str, int]] = []
        self._zero_totals = zero_first_totals
        self._resting = np.array([*frozen_parts], np.int64)
        self._id_types = {
            name: members.schema[name].dataType for name in ("vid", "community")
        }
        self._cached: list[RDD] = []
        self._removals: list[Callable[[], None]] = []
        self._names: RDD | None = None

        rows = graph.arc_count + graph.vertex_count
        cores = spark.sparkContext.defaultParallelism
        min_partitions = choose_partition_count(spark, rows // _ARCS_PER_ROW)
        num_partitions = partitions or (
            min_partitions
            if min_partitions < cores
            else cores * math.ceil(min_partitions / cores)
        )
        ranges = _compute_range_bounds(members, rows, num_partitions)
        self._hubs = ranges.hubs | {"home": ranges.home(ranges.hubs["vid"])}
        edges = graph.edges.selectExpr(
            "bigint(src)", "bigint(dst)", "bigint(w)"
        ).dropna()
        packed_arcs = self._turn(
            partial(range_moves.pack_arcs, ranges, self._resting),
            shuffle_table_messages(
                members.select(*MEMBER_COLUMNS), ranges.address_members, num_partitions
            ),
            shuffle_table_messages(edges, ranges.address_edges, num_partitions),
        )
        self._ledgers = self._turn(
            range_moves.open_ledger, shuffle_messages(packed_arcs)
        )
        self._arcs = self._turn(
            range_moves.connect,
            packed_arcs,
            self._ledgers,
            shuffle_messages(self._ledgers),
        )
        self._views = self._turn(range_moves.enter, self._arcs)
        self._news = shuffle_messages(self._views)

    def run(self, direction: Direction) -> Counter[int]:
        """Run one cycle and return the move count per part."""
        return self._advance(direction is Direction.LOWER)

    def rest(self, parts: Collection[int]) -> None:
        """Freeze additional parts so that their vertices no longer move."""
        self._resting = np.r_[self._resting, np.array([*parts], np.int64)]

    def records(self) -> DataFrame:
        """Finish the cycles and return vertex records matching :meth:`MoveRule.describe`.

        Materialize the result before calling :meth:`close`.
        """
        self._advance(None)
        labels_rdd = self._turn(range_moves.tell_names, self._ledgers, self._news)
        self._names = shuffle_messages(labels_rdd)
        records = self._table(range_moves.record, RANGE_RECORD_COLUMNS)
        flag_columns = {name: F.col(name) > 0 for name in ("linked", "modified")}
        id_columns = {
            name: F.col(name).cast(dtype) for name, dtype in self._id_types.items()
        }
        return records.withColumns(
            id_columns | flag_columns | {"s_in": F.expr("k - weight_in")}
        )

    def links(self) -> DataFrame:
        """Return the inter-community edges, pre-aggregated per partition.

        Call this after :meth:`records`. No join is needed because the arcs are already co-located
        with the labels of both endpoints.
        """
        return self._table(range_moves.collapse, LINK_COLUMNS)

    def close(self) -> None:
        """Unpersist the cached RDDs and delete their checkpoints."""
        self._keep_only()
        self._replace_checkpoints()

    def _turn(self, step_fn: Callable[..., SuperstepResult], *inputs: RDD) -> RDD:
        self._cached.append(run_superstep(step_fn, *inputs))
        return self._cached[-1]

    def _table(
        self, step_fn: Callable[..., SuperstepResult], columns: Sequence[str]
    ) -> DataFrame:
        result_rdd = self._turn(step_fn, self._arcs, self._views, self._names)
        packed_df = self._spark.createDataFrame(
            result_rdd.map(lambda r: (r.keeps,)), "packed binary"
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return packed_df.mapInArrow(partial(_unpack_batches, columns), schema)

    def _advance(self, lower: bool | None) -> Counter:
        update_totals = partial(range_moves.book, self._hubs, self._zero_totals)
        run_cycle = partial(range_moves.cycle, lower, self._resting, self._zero_totals)
        self._ledgers = community_state = self._turn(
            update_totals, self._ledgers, self._news
        )
        self._views = self._turn(
            run_cycle,
            self._arcs,
            self._views,
            community_state,
            shuffle_messages(community_state),
        )
        if (
            lower is not None
            and (len(self.standings) + 1) % _CYCLES_PER_CHECKPOINT == 0
        ):
            self._replace_checkpoints(community_state, self._views)

        self._news = shuffle_messages(self._views)
        counters = collect_counters(self._news)
        self._keep_only(self._arcs, self._views, community_state)
        self._zero_totals = False
        metric_names = ("communities", "squared_totals", "inner_weight")
        self.standings.append({name: counters.pop(name) for name in metric_names})
        return counters

    def _keep_only(self, *retained_rdds: RDD) -> None:
        for rdd in self._cached:
            if rdd not in retained_rdds:
                rdd.unpersist()
        self._cached = list(retained_rdds)

    def _replace_checkpoints(self, *rdds: RDD) -> None:
        previous_cleanups = self._removals
        self._removals = [checkpoint_partitions(self._spark, rdd) for rdd in rdds]
        for cleanup in previous_cleanups:
            cleanup()


def _compute_range_bounds(members: DataFrame, rows: int, count: int) -> Ranges:
    """Compute ID range bounds that balance arc counts, using a sample that includes every hub."""
    sample_interval = max(1, rows // (count * _SAMPLES_PER_PARTITION))
    sampled_df = members.filter(
        F.pmod(F.xxhash64("vid"), F.lit(sample_interval)) <= F.col("arc_count")
    )
    table = sampled_df.select(*MEMBER_COLUMNS, "arc_count").toArrow().sort_by("vid")
    sample = {name: table[name].to_numpy() for name in table.column_names}
    is_hub = sample["arc_count"] > _HUB_THRESHOLD_FRACTION * rows / count
    weights = np.where(is_hub, 1, np.maximum(sample["arc_count"] + 1, sample_interval))
    labels = distinct(sample["community"])
    quantiles = np.arange(1, count if len(weights) else 1) / count
    return Ranges(
        count,
        sample["vid"][weights.cumsum().searchsorted(quantiles * weights.sum())],
        labels[(quantiles * len(labels)).astype(int)],
        {name: sample[name][is_hub] for name in MEMBER_COLUMNS},
    )


def _unpack_batches(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["packed"]:
            columns = np.frombuffer(packed.as_py(), "<i8").reshape(len(names), -1)
            yield pa.record_batch(list(columns), names)
