"""Run one cycle of vertex moves as Spark jobs over :mod:`~kith.operators.arc_blocks`.

All arcs of a non-hub vertex are in one block, so its move is computed locally. A hub's arcs are
spread across all blocks. Per-block bounds usually prove that the hub cannot move; otherwise its
link weights are aggregated exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.measures import excess_weight
from kith.operators.arc_blocks import (
    ORIGIN_COLUMNS,
    TOTAL_COLUMNS,
    Arrays,
    Block,
    Patch,
    Scoring,
)
from kith.operators.moves import Direction

Batches = Iterator[pa.RecordBatch]


class BlockMoves:
    """Move computations over either arcs joined to their values or blocks serialized from them.

    ``vertex_columns`` lists the bigint columns stored on each vertex's self-arc. ``hubs`` holds
    the self-arc of every hub, and ``patch`` holds the updates since the blocks were serialized.
    """

    def __init__(self, scoring: Scoring, vertex_columns: Sequence[str]):
        self.hubs: pa.Table | None = None
        self.patch: Broadcast[Patch] | None = None
        self._scoring = scoring
        self._vertex = ["vid", *vertex_columns]
        self._move = [*self._vertex, *TOTAL_COLUMNS, *ORIGIN_COLUMNS]

        m = F.col("m") if scoring.m is None else F.lit(scoring.m)
        k = F.col("k")
        link = F.col("link")
        total = F.col("s_tot")
        move_bound = excess_weight(
            m, F.col("rival"), k, F.expr("if(k > 0, least, most)")
        )
        is_candidate = (link != 0) & ((total != k) | F.lit(scoring.by_weight))
        current_score = F.when(
            is_candidate, excess_weight(m, F.col("inner_weight"), k, total - k)
        ).otherwise(0)
        self._doubtful = F.when(
            (move_bound > 0) & (move_bound >= current_score), F.col("vid")
        ).alias("doubtful")
        self._score = excess_weight(
            m, F.expr("sum(link) + bonus"), k, F.col("others"), scoring.factors
        )

    def pack(self, arcs: DataFrame, of_hubs: bool = False) -> DataFrame:
        """Serialize each partition into a single ``block`` row."""
        hubs = self.hubs if of_hubs else None

        def serialize_partition(batches: Batches) -> Batches:
            for block in _build_blocks(batches, hubs):
                yield pa.record_batch(
                    {"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]}
                )

        return arcs.select(*self._vertex, "nbr", "w", *TOTAL_COLUMNS).mapInArrow(
            serialize_partition, "block binary"
        )

    def moves(self, direction: Direction, df: DataFrame) -> DataFrame:
        """Return the moves of non-hub vertices, plus rows with only a partial ``inner_weight``."""
        scoring = self._scoring
        is_lower = direction is Direction.LOWER

        def compute_moves(block: Block) -> Iterator[Arrays]:
            yield block.moves(scoring, is_lower)
            inner_weight = block.inner_weight() + block.vertices["weight_in"].sum()
            yield {"inner_weight": np.array([inner_weight])}

        return self._mapped(
            df, compute_moves, [*self._move, "inner_weight", "doubtful"]
        )

    def doubts(self, df: DataFrame) -> DataFrame:
        """Return each hub's ``inner_weight``, with its id in ``doubtful`` if it might move."""
        return self.standings(df, of_hubs=True).select("inner_weight", self._doubtful)

    def hub_moves(
        self, direction: Direction, hub_ids: list[int], df: DataFrame
    ) -> DataFrame:
        """Compute moves for the given hubs by summing their link weights across all blocks."""
        scoring = self._scoring
        group_columns = [*self._move, "bonus", "others"]
        partial_links = self._mapped(
            df,
            lambda block: [block.links(scoring, hub_ids)],
            [*group_columns, "link"],
            of_hubs=True,
        )
        return (
            partial_links.groupBy(*group_columns)
            .agg(self._score.alias("score"))
            .filter("score > 0")
            .groupBy(*self._vertex, *ORIGIN_COLUMNS)
            .agg(F.max(F.struct("score", *TOTAL_COLUMNS)).alias("best"))
            .select("*", "best.*")
            .filter(
                direction.destination(F.col("origin"), F.col("community"))
                != F.col("origin")
            )
            .select(*self._move)
        )

    def standings(self, df: DataFrame, of_hubs: bool = False) -> DataFrame:
        """Compute :meth:`Block.standings` over all arcs of each vertex and add ``inner_weight``."""
        group_columns = [*self._vertex, "community", "s_tot"]
        agg_funcs = {
            "link": "sum",
            "links": "sum",
            "rival": "sum",
            "least": "min",
            "most": "max",
        }
        stats = self._mapped(
            df, lambda block: [block.standings()], [*group_columns, *agg_funcs], of_hubs
        )
        if of_hubs:
            stats = stats.groupBy(*group_columns).agg(
                *(F.expr(f"{f}({c}) {c}") for c, f in agg_funcs.items())
            )
        return stats.selectExpr(
            "*", "weight_in + link AS inner_weight", "links > 0 AS linked"
        )

    def _mapped(
        self,
        df: DataFrame,
        block_func: Callable[[Block], Iterable[Arrays]],
        output_columns: Sequence[str],
        of_hubs: bool = False,
    ) -> DataFrame:
        patch = self.patch
        hubs = self.hubs if of_hubs else None
        schema = pa.schema([(name, pa.int64()) for name in output_columns])

        def map_partition(batches: Batches) -> Batches:
            for block in (
                _deserialize_blocks(batches, patch.value)
                if patch
                else _build_blocks(batches, hubs)
            ):
                for arrays in block_func(block):
                    nulls = pa.nulls(len(next(iter(arrays.values()))), pa.int64())
                    yield pa.record_batch(
                        [arrays.get(c, nulls) for c in output_columns], schema=schema
                    )

        if patch:
            # Coalesce because launching a task takes longer than processing a single block.
            df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        else:
            df = df.select(*self._vertex, "w", "community", "s_tot")
        return df.mapInArrow(
            map_partition, ", ".join(f"{name} bigint" for name in output_columns)
        )


def _build_blocks(batches: Batches, hubs: pa.Table | None) -> Iterator[Block]:
    """Yield one block for a non-empty partition. Hub blocks include every hub's self-arc."""
    if buffered_batches := list(batches):
        arcs = pa.Table.from_batches(buffered_batches)
        if hubs is not None:
            tables = [arcs.filter(arcs["w"].is_valid()), hubs.select(arcs.column_names)]
            arcs = pa.concat_tables(tables, promote_options="default")
        block = Block.of(arcs)
        del buffered_batches, arcs
        yield block


def _deserialize_blocks(batches: Batches, patch: Patch) -> Iterator[Block]:
    for batch in batches:
        for serialized_block in batch["block"]:
            yield pickle.loads(serialized_block.as_buffer()).patched(patch)
