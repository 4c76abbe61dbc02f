"""Interleave sources to target weights by proportionate-fair scheduling (Baruah et al., 1996).

Each source is split into fixed-size blocks, and one block is scheduled per *slot*. Block ``i`` of
a source with weight ``w`` is released at ``floor(i / w)`` and is due before ``ceil((i + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline, so after any ``t`` slots a
source's block count deviates from ``w * t`` by less than one.

Weights are integer slot counts per period, so the schedule repeats. It is computed for one period
and joined to the blocks to assign their slots.

If any source's weight is below one slot per period, no short repeating period exists. All sources
then become leaves of a binary tree, where each node divides its slots between its two children in
proportion to their weights. This supports any number of individually weighted sources and keeps
each less than 1.5 blocks from ``w * t``; a block can miss its window by half the window's length.

Only built-in Spark functions are used, and no source is sorted in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.llm.expressions import index_range, let
from kith.llm.frames import unnest_columns, nest_columns, with_running_total
from kith.operators.joins import lookup
from kith.runtime.scratch import materialize, materialize_with_metrics

_DEFAULT_SIZE_EXPR = "length(text)"
_RESULT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)
_WEIGHT_UNITS = 10**12
_TOP_LEVEL = _WEIGHT_UNITS.bit_length()
_BAND_BITS = 6
_DIGIT_BITS = 16


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``size`` is a SQL expression for the size of a row, and ``block_size`` uses the same units.

    ``resolution`` is the approximate maximum number of slots per period. Weights with a common
    denominator up to that are matched exactly; others use the closest such period. If any weight is
    below ``1 / resolution``, all sources use the tree schedule, accurate to twelve decimal places.

    Data is never repeated, so the mix ends once exhausted sources account for more than ``slack``
    of the weight. This prevents one tiny source from ending the mix early. With ``slack=0``, the
    deviation bound holds for every source throughout the mix.
    """

    block_size: int = 4096
    resolution: int = 1000
    slack: float = 0.01
    size: str = _DEFAULT_SIZE_EXPR


def tempered_weights(
    docs: DataFrame, exponent: float = 0.7, size: str = _DEFAULT_SIZE_EXPR
) -> DataFrame:
    """Return ``source, weight``, where the weight is the source's size raised to ``exponent``.

    An exponent of 1 preserves the original proportions, and 0 gives uniform weights.
    """
    return docs.groupBy("source").agg(
        F.pow(F.sum(_row_size(size)), exponent).alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Schedule ``doc_id, source, text`` rows using a ``source, weight`` table of relative weights.

    Every row is returned with the source ``block`` it starts in, that block's ``release``,
    ``deadline`` and ``slot``, the rounded ``target_weight``, a unique sort key ``position``, and an
    ``in_mix`` flag for slots before the end of the mix. Documents are not split, so a source can
    overshoot by the remainder of one document; :func:`mix_pieces` enforces the bound at character
    level.

    Within a source, documents are ordered by a hash of their id. A null source is treated as a
    regular source, null or empty text has size 1, and duplicate rows are scheduled consecutively.
    Rows whose source has no positive weight get null schedule columns and are not in the mix.
    """
    df, schedule = _with_source_offsets(docs, weights, settings)
    return unnest_columns(_schedule_rows(df, schedule, settings), *_RESULT_COLUMNS)


def mix_pieces(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Schedule like :func:`mix_sources`, but return one row per block that a document overlaps.

    Each piece has a ``start`` and ``length`` within its document, in size units. Every block except
    a source's last is exactly full. Rows without a weight are not split. All columns are copied to
    each piece, so pass precomputed sizes rather than long texts.
    """
    df, schedule = _with_source_offsets(docs, weights, settings)
    size = settings.block_size
    offset = F.col("before")
    doc_end = offset + F.col("size")
    bounds = F.when(
        F.col("lane") >= 0, F.sequence(offset - offset % size, doc_end - 1, F.lit(size))
    )
    start = F.greatest(offset, "border")
    end = F.least(doc_end, F.col("border") + size)
    pieces = df.withColumn("border", F.explode_outer(bounds)).withColumns(
        {"start": start - offset, "length": end - start, "before": start}
    )
    return unnest_columns(
        _schedule_rows(pieces, schedule, settings), "start", "length", *_RESULT_COLUMNS
    )


def take_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources`, in mix order, with the input schema."""
    cols = {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "size": _row_size(settings.size),
    }
    mixed = mix_sources(
        nest_columns(docs, **cols), weights, replace(settings, size="size")
    )
    return unnest_columns(mixed.filter("in_mix").orderBy("position"))


def _with_source_offsets(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their source offsets, and the per-source schedule.

    ``lane`` is the numeric source id (-1 if unweighted), and ``before`` is the offset within it.
    """
    nested = nest_columns(docs, source=F.col("source"), size=_row_size(settings.size))
    sources, schedule = _build_source_schedule(nested, weights, settings)
    keyed = nested.select("row", "size", _source_key().alias("key"))
    joined = lookup(keyed, sources.select("key", "lane"), "key", "left").fillna(
        {"lane": -1}
    )
    offsets = with_running_total(
        joined, "lane", ["row.doc_id", "size"], F.col("size"), "before"
    )
    return offsets, materialize(schedule)


def _schedule_rows(
    df: DataFrame, schedule: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each row to the block it starts in and add that block's schedule columns."""
    block = f"before DIV {settings.block_size}"
    offset = F.col("before") % settings.block_size
    blocks = df.withColumn("block", F.expr(f"if(lane < 0, NULL, {block})"))
    scheduled = lookup(blocks, schedule, "lane", "left").withColumn(
        "slot", _block_slot(schedule, "block")
    )
    return scheduled.withColumns(
        {
            "target_weight": F.expr("share / period"),
            "release": F.expr(f"{_wide_literal('block')} * period DIV share"),
            "deadline": F.expr(
                f"({_wide_literal('block + 1')} * period + share - 1) DIV share"
            ),
            "position": F.col("slot") * settings.block_size + offset,
            "in_mix": F.coalesce(
                F.col("slot") < _find_end_slot(schedule, settings), F.lit(False)
            ),
        }
    )


def _row_size(size_expr: str) -> Column:
    return F.greatest(F.expr(size_expr), F.lit(1)).cast("long")


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.array(F.col("source").cast("string"))


def _wide_literal(int_expr: str) -> str:
    """Cast an integer SQL expression to decimal so multiplying by a share cannot overflow."""
    return f"CAST({int_expr} AS decimal(19, 0))"


def _block_slot(schedule: DataFrame, block: str) -> Column:
    """Compute a block's slot from ``turns`` (periodic schedule) or ``splits`` (tree schedule).

    In the tree, a child's ``i``-th slot is the parent slot in which its cumulative share reaches
    ``i + 1/2``. If both children tie on a slot boundary, the left child goes first.
    """
    if "turns" in schedule.columns:
        return F.expr(
            f"{block} DIV share * period + turns[CAST({block} % share AS int)]"
        )
    parent_slot = f"({_wide_literal('2 * i + 1')} * node.whole - int(node.is_left)) DIV (2 * node.part)"
    return F.expr(f"aggregate(splits, {block}, (i, node) -> {parent_slot})")


def _build_source_schedule(
    df: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted sources, each with a ``key`` and unique ``lane``, and their schedule."""
    sizes = df.groupBy(_source_key().alias("key")).agg(F.sum("size").alias("size"))
    positive = weights.filter("weight > 0 AND NOT isnan(weight)")
    max_weights = positive.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        sizes.join(max_weights, "key").withColumn(
            "weight", F.col("weight").cast("double")
        ),
        weight=F.coalesce(F.sum("weight"), F.lit(1.0)),
        lightest=F.coalesce(F.min("weight"), F.lit(1.0)),
    )
    if round(metrics["lightest"] * settings.resolution / metrics["weight"], 6) < 1:
        units = F.round(F.col("weight") / metrics["weight"] * _WEIGHT_UNITS).cast(
            "long"
        )
        with_shares = sources.withColumn("share", F.greatest(units, F.lit(1)))
        leaves = materialize(_assign_tree_leaves(with_shares, settings.resolution))
        return leaves, _build_tree_schedule(leaves)

    # Each source has at least one slot, so the global window has at most ``resolution`` rows.
    slots = F.round(F.col("weight") * settings.resolution / metrics["weight"], 6)
    lane = F.expr("bigint(row_number() OVER (ORDER BY key))")
    numbered = materialize(sources.withColumns({"slots": slots, "lane": lane}))
    return numbered, _build_periodic_schedule(numbered, settings)


def _assign_tree_leaves(sources: DataFrame, resolution: int) -> DataFrame:
    """Assign each source a ``height`` in the tree and a ``lane`` whose bits encode its path.

    In descending weight order, each source gets an integer range whose length is its ``share``
    rounded down to a power of two. This pairs sources of similar weight, so weights roughly double
    at each level. Low-weight sources get a separate subtree of the root, which spreads them evenly
    as a group.
    """
    low_bits = f"greatest(height - {_BAND_BITS}, 0)"
    band = F.struct(
        (F.col("share") * resolution < _WEIGHT_UNITS).alias("is_light"),
        F.expr(f"shiftleft(shiftright(share, {low_bits}), {low_bits})").alias(
            "least_share"
        ),
    )
    banded = sources.withColumn("height", F.length(F.bin("share")) - 1).withColumn(
        "band", band
    )
    width = F.expr("shiftleft(1L, height)")
    # The number of bands is logarithmic in the range of the shares, so they fit in a single task.
    bands = banded.groupBy("band").agg(F.sum(width).alias("stretch"))
    offset = (
        "sum(stretch) OVER (PARTITION BY band.is_light ORDER BY band DESC) - stretch"
    )
    starts = bands.selectExpr(
        "band", f"if(band.is_light, {2**_TOP_LEVEL}, 0) + {offset} AS start"
    )
    leaves = lookup(
        with_running_total(banded, "band", ["key"], width, "inside"), starts, "band"
    )
    return leaves.selectExpr("key", "size", "share", "height", "start + inside AS lane")


def _build_tree_schedule(leaves: DataFrame) -> DataFrame:
    """Return each lane's ``supply``, ``share`` of the ``period``, and ancestor ``splits``.

    Each split adds at most half a slot of error, scaled by the source's fraction of that subtree's
    weight. From leaf to root these fractions sum to less than 1 + 1 + 1/2 + 1/4 + ..., which gives
    the 1.5-block bound.
    """
    period = leaves.agg(F.sum("share")).first()[0]
    levels = F.explode(F.sequence("height", F.lit(_TOP_LEVEL)))
    paths = leaves.withColumn("level", levels).selectExpr(
        "*", "shiftright(lane, level + 1) AS node", "getbit(lane, level) = 0 AS is_left"
    )
    nodes = paths.groupBy("level", "node").agg(
        F.sum("share").alias("whole"), F.expr("sum(if(is_left, share, 0)) AS on_left")
    )
    part = F.expr("if(is_left, on_left, whole - on_left)")
    split = F.when(
        part < F.col("whole"), F.struct("level", "is_left", part.alias("part"), "whole")
    )
    return (
        lookup(paths, nodes, ["level", "node"])
        .groupBy("lane", F.col("size").alias("supply"), "share")
        .agg(F.sort_array(F.collect_list(split)).alias("splits"))
        .withColumn("period", F.lit(period))
    )


def _build_periodic_schedule(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each lane's ``supply``, ``share`` of the ``period``, and assigned slots (``turns``).

    There are at most ``resolution`` lanes, so they fit in a single row and can be broadcast.
    """
    lanes = sources.groupBy("lane").agg(
        (F.round(F.sum("slots"), 6) / settings.resolution).alias("weight"),
        F.sum("size").alias("supply"),
    )
    packed_lanes = lanes.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("lanes"))
    assignments = _earliest_deadline_first(F.col("share"), F.col("period"))
    return (
        _with_closest_shares(packed_lanes, settings.resolution)
        .select(
            "period",
            F.inline(F.arrays_zip("lanes", "share", assignments.alias("turns"))),
        )
        .select("lanes.lane", "lanes.supply", "share", "period", "turns")
    )


def _with_closest_shares(packed_lanes: DataFrame, resolution: int) -> DataFrame:
    """Add the ``period`` and per-lane integer ``share`` that minimize the maximum weight error.

    Short periods are skipped because each has a multiple above half of ``resolution``.
    """

    def to_share(weight: Column) -> Column:
        return F.greatest(F.round(weight * F.col("aim")), F.lit(1)).cast("long")

    def error(share: Column, weight: Column) -> Column:
        return F.round(F.abs(share / F.col("period") - weight), 7)

    target_periods = F.sequence(F.lit(resolution // 2 + 1), F.lit(resolution))
    candidates = (
        packed_lanes.withColumn("aim", F.explode(target_periods))
        .withColumn("share", F.transform("lanes.weight", to_share))
        .withColumn(
            "period", F.expr("aggregate(share, 0L, (total, more) -> total + more)")
        )
    )
    return candidates.orderBy(
        F.array_max(F.zip_with("share", "lanes.weight", error)), "aim"
    ).limit(1)


def _earliest_deadline_first(shares: Column, period: Column) -> Column:
    """Return the slots assigned to each lane in one period. Ties go to the lower lane index."""

    def assign_slot(acc: Column, slot: Column) -> Column:
        def next_deadline(slots: Column, share: Column) -> Column:
            is_released = F.floor(F.size(slots) * period / share) <= slot
            return F.when(is_released, F.ceil((F.size(slots) + 1) * period / share))

        def append_slot(lane: Column) -> Column:
            updated = F.concat(acc[lane], F.array(slot))
            return F.transform(
                acc, lambda slots, i: F.when(i == lane, updated).otherwise(slots)
            )

        deadlines = F.zip_with(acc, shares, next_deadline)
        earliest_lane = let(
            deadlines, lambda arr: F.array_position(arr, F.array_min(arr)) - 1
        )
        return let(earliest_lane, append_slot)

    empty_schedule = F.transform(shares, lambda _: F.array()).cast("array<array<long>>")
    return F.aggregate(index_range(period), empty_schedule, assign_slot)


def _find_end_slot(schedule: DataFrame, settings: MixSettings) -> int:
    """Find the first slot at which exhausted lanes account for more than ``slack`` of the weight.

    In a periodic schedule, a lane is exhausted right after a partial block, or otherwise at its
    first missing block. In a tree schedule, a low-weight source's only block can be scheduled long
    before its deadline, so a lane is exhausted once its last block has been scheduled and its
    cumulative target has reached its supply.
    """
    size = settings.block_size
    if "turns" in schedule.columns:
        slot = _block_slot(schedule, f"(supply DIV {size})") + (
            F.col("supply") % size > 0
        ).cast("int")
    else:
        target_slot = F.expr(
            f"{_wide_literal('supply')} * period DIV ({_wide_literal('share')} * {size})"
        )
        slot = F.greatest(
            _block_slot(schedule, f"((supply - 1) DIV {size})") + 1, target_slot
        )
    lane_ends = schedule.select("share", "period", slot.alias("slot"))
    max_slot = lane_ends.agg(F.max("slot")).first()[0] or 0

    # Use radix selection so that a single task only handles the totals for one digit at a time.
    end_slot = 0
    for shift in reversed(range(0, max_slot.bit_length(), _DIGIT_BITS)):
        digit = F.shiftright(F.greatest(F.col("slot") - end_slot, F.lit(0)), shift)
        totals = (
            lane_ends.filter(digit < 2**_DIGIT_BITS)
            .groupBy(digit.alias("digit"), "period")
            .agg(F.sum("share").alias("share"))
            .withColumn(
                "lost", F.sum("share").over(Window.orderBy("digit")) / F.col("period")
            )
        )
        end_digit = (
            totals.filter(F.col("lost") > settings.slack).agg(F.min("digit")).first()[0]
        )
        end_slot += (end_digit or 0) << shift
    return end_slot
