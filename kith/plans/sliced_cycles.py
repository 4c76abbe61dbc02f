"""Move cycles on a sliced layout that shuffle and write only deltas as a level nears convergence.

While many vertices move, each cycle joins all labels to the arcs and materializes all vertices.
Once few move, a snapshot of the labels and totals is *pinned*: cached with the arcs as packed
blocks. Each later cycle overlays a *patch* (the vertices moved since the snapshot and their
community totals) and materializes only its own moves. Moves are counted before they are added to
the patch; if they would exceed its size limit, it is merged into the vertex table. Every vertex is
scored in every cycle, so both modes produce the same moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import sum_or_zero
from kith.operators.adjacency import (
    STATIC_PLAN_SETTINGS,
    SlicedAdjacency,
    SlicedStep,
    Update,
)
from kith.operators.arc_blocks import ORIGIN_COLUMNS, TOTAL_COLUMNS, Patch, Scoring
from kith.operators.block_moves import BlockMoves
from kith.operators.joins import lookup
from kith.operators.moves import Direction
from kith.runtime.scratch import release_scratch, materialize, materialize_with_metrics
from kith.runtime.settings import PARTITION_ROWS, limit, overridden
from kith.runtime.shipping import ship_package

# Pinning costs one cycle's shuffle, so a patch should fit several cycles of moves to amortise it.
_CYCLES_PER_PATCH = 3
# Limits plan size: merging a patch reads the move tables of all its cycles in one query plan.
_MAX_TABLES_PER_PATCH = 256
# Each task packs its whole partition, so AQE must not coalesce the partitions sized by the layout.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class SlicedCycles:
    """Run sliced move cycles and maintain a level's community assignment between them.

    ``members`` has ``vid``, ``community`` and the bigint columns stored on each vertex's self-arc,
    including ``k`` and ``weight_in``. With ``zero_first_totals``, the first cycle treats every
    community total as 0.
    """

    def __init__(
        self,
        scoring: Scoring,
        adjacency: SlicedAdjacency,
        members: DataFrame,
        zero_first_totals: bool = False,
    ):
        self._spark = members.sparkSession
        self._adjacency = adjacency
        self._scoring = scoring
        ship_package(self._spark)
        self._described = [
            name for name in members.columns if name not in ("vid", "community")
        ]
        self._patch_rows = limit(self._spark, PARTITION_ROWS)
        self._zero_totals = zero_first_totals
        self._blocks = BlockMoves(scoring, self._described)
        self._pin, self._pinned_step = ExitStack(), None
        self._patch, self._patched = Patch(), 0
        self._unmerged: list[DataFrame] = []
        self._latest: list[DataFrame] = []
        self._start_from(members)
        self._moved = self._of_totals["communities"] / 2

    def run(
        self, direction: Direction, filter_moves: Update = lambda moves: moves
    ) -> dict:
        """Run one cycle, applying only the moves ``filter_moves`` keeps, and return its metrics."""
        few_moves = self._moved * _CYCLES_PER_PATCH <= self._patch_rows
        if few_moves and not (self._pinned_step or self._zero_totals):
            self._fetch_hubs()
            pack = self._blocks.pack
            pinned = self._adjacency.pinned(
                self._values(), pack, partial(pack, of_hubs=True)
            )
            self._pinned_step = self._pin.enter_context(pinned)

        metrics = self._save_moves(direction, filter_moves)
        self._zero_totals, self._moved = False, metrics["moved"]
        self._patched += self._moved
        fits_in_patch = (
            self._patched <= self._patch_rows
            and len(self._unmerged) < _MAX_TABLES_PER_PATCH
        )
        if not (self._pinned_step and fits_in_patch):
            self._merge()
        elif self._moved:
            self._extend_patch()
        return metrics | self._of_totals

    def moves(self) -> DataFrame:
        """Return the vertices that moved from ``origin`` to ``community`` in the latest cycle."""
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union_by_name, self._latest).filter("vid IS NOT NULL")

    def state(self) -> DataFrame:
        """Return ``vid, community, s_tot, size`` for all vertices, valid until the next cycle."""
        if self._unmerged:
            self._merge()
        return self._values()

    def records(self) -> DataFrame:
        """Finish the cycles and materialize vertex records matching :meth:`MoveRule.describe`."""
        with self._stepping() as (step, blocks):
            vertex_stats = step(
                blocks.standings, partial(blocks.standings, of_hubs=True)
            )
            moved_vertices = self.moves().selectExpr("vid", "true AS modified")
            return self._adjacency.settle(
                lookup(vertex_stats, moved_vertices, "vid", "left").selectExpr(
                    *(
                        "vid",
                        "community",
                        "s_tot",
                        "inner_weight",
                        "linked",
                        *self._described,
                    ),
                    "k - weight_in AS s_in",
                    "modified IS NOT NULL AS modified",
                )
            )

    def close(self) -> None:
        """Release the cached arcs and the materialized moves and totals."""
        self._pin.close()
        release_scratch(self._totals, *self._unmerged, *self._latest)

    def _start_from(self, members: DataFrame) -> None:
        s_tot = F.col("s_tot").cast(self._scoring.factors)
        self._members = members
        self._totals, self._of_totals = materialize_with_metrics(
            members.groupBy("community").agg(
                F.sum("k").alias("s_tot"), F.count("*").alias("size")
            ),
            communities=F.count("*"),
            squared_totals=sum_or_zero(s_tot * s_tot),
        )

    def _shown_totals(self) -> DataFrame:
        return (
            self._totals.withColumn("s_tot", F.expr("0L"))
            if self._zero_totals
            else self._totals
        )

    def _values(self) -> DataFrame:
        return lookup(
            self._members.select("vid", "community"), self._shown_totals(), "community"
        )

    def _fetch_hubs(self) -> None:
        """Collect each hub's self-arc to the driver. The layout bounds the number of hubs."""
        if hubs := self._adjacency.hubs_among(self._members):
            hub_totals = self._shown_totals().join(F.broadcast(hubs), "community")
            self._blocks.hubs = hub_totals.selectExpr(
                "*", "vid AS nbr", "bigint(NULL) AS w"
            ).toArrow()

    @contextmanager
    def _stepping(self) -> Iterator[tuple[SlicedStep, BlockMoves]]:
        """Yield a step function over the arcs and its update functions, using the current labels."""
        if not self._pinned_step:
            self._fetch_hubs()
            with overridden(self._spark, _NO_COALESCE_CONF):
                yield partial(self._adjacency.step, self._values()), self._blocks
            return
        self._blocks.patch = self._spark.sparkContext.broadcast(self._patch)
        try:
            with overridden(self._spark, STATIC_PLAN_SETTINGS):
                yield self._pinned_step, self._blocks
        finally:
            self._blocks.patch.destroy()
            self._blocks.patch = None

    def _save_moves(self, direction: Direction, filter_moves: Update) -> dict:
        if not self._unmerged:
            release_scratch(*self._latest)
        with self._stepping() as (step, blocks):
            moves, metrics = materialize_with_metrics(
                filter_moves(step(partial(blocks.moves, direction), blocks.doubts)),
                moved=F.count("vid"),
                inner_weight=sum_or_zero("inner_weight"),
                doubtful=F.count("doubtful"),
            )
            self._latest = [moves]
            if metrics.pop("doubtful"):
                unresolved_hubs = (
                    moves.select("doubtful").dropna().toArrow()["doubtful"].to_pylist()
                )
                hub_moves = filter_moves(
                    step(None, partial(blocks.hub_moves, direction, unresolved_hubs))
                )
                moves, hub_metrics = materialize_with_metrics(
                    hub_moves, moved=F.count("*")
                )
                self._latest.append(moves)
                metrics["moved"] += hub_metrics["moved"]
        self._unmerged += self._latest
        return metrics

    def _extend_patch(self) -> None:
        moves = (
            self.moves().select("vid", "k", *TOTAL_COLUMNS, *ORIGIN_COLUMNS).toArrow()
        )
        arrays = {name: moves[name].to_numpy() for name in moves.column_names}
        self._patch, deltas = self._patch.after(arrays)
        self._of_totals = {
            name: int(self._of_totals[name]) + delta for name, delta in deltas.items()
        }

    def _merge(self) -> None:
        """Merge pending moves into the vertex table, keeping the latest labels; reset the patch."""
        versions = [
            df.filter("vid IS NOT NULL").selectExpr(
                *self._members.columns, f"{version} AS step"
            )
            for version, df in enumerate([self._members, *self._unmerged])
        ]
        latest_label = F.max_by("community", "step").alias("community")
        members = (
            reduce(DataFrame.union, versions)
            .groupBy("vid", *self._described)
            .agg(latest_label)
        )
        self._pin.close()
        stale_tables = [self._totals, *self._unmerged[: -len(self._latest)]]
        self._start_from(self._adjacency.settle(members))
        release_scratch(*stale_tables)
        self._pinned_step, self._patch, self._patched, self._unmerged = (
            None,
            Patch(),
            0,
            [],
        )
