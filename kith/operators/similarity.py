"""Jaccard similarity join on neighbour sets, using prefix filtering and MinHash banding.

Each neighbour list is sorted by ascending degree. Two lists with enough overlap must share an entry
in their prefixes (Xiao et al., 2008), so only prefix entries generate candidate pairs. Hubs sort
last, where they still count towards the overlap but generate no candidates.

A neighbour that appears in many prefixes would still generate every pair in its bucket. In such
oversized buckets, two vertices must also match on a band of the MinHash signatures of their full
lists. The overlap of every candidate pair is then computed exactly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.edges import arcs, neighbor_pairs
from kith.operators.joins import lookup, lookup_endpoints
from kith.runtime.scratch import materialize

_HASHES_PER_BAND = 4
_MAX_BANDS = 256


def similar_pairs(
    edges: DataFrame,
    min_jaccard: float = 0.4,
    min_neighbors: int = 10,
    chunk_size: int = 2048,
    hot_key_threshold: int = 32,
    false_negative_rate: float = 0.01,
) -> DataFrame:
    """Return pairs ``vid_a < vid_b`` that meet ``min_jaccard``, with ``common`` neighbour counts.

    Both vertices need at least ``min_neighbors`` neighbours. All returned values are exact. A pair
    can be missed only if every neighbour that generates it appears in more than
    ``hot_key_threshold`` prefixes, and then with probability at most ``false_negative_rate``.
    ``chunk_size`` is the target number of ids per row; chunking reduces the skew caused by hubs.
    """
    threshold = Fraction(str(min_jaccard))
    chunks = materialize(_neighbor_chunks(edges, min_neighbors, chunk_size))
    candidates = _candidates(chunks, threshold, hot_key_threshold, false_negative_rate)
    overlaps = _count_common_neighbors(candidates, chunks, chunk_size)
    common = F.col("common")
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    return overlaps.filter(
        _meets_jaccard_threshold(common, small_size, large_size, threshold)
    ).select(
        F.least("small", "large").alias("vid_a"),
        F.greatest("small", "large").alias("vid_b"),
        common,
        (common / (small_size + large_size - common)).alias("jaccard"),
    )


def _meets_jaccard_threshold(
    common: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        common * threshold.denominator
        >= (size + other_size - common) * threshold.numerator
    )


def _chunk_count(size_col: str, chunk_size: int) -> Column:
    """Return the number of chunks for a neighbour list, rounded up to a power of two.

    This maps each chunk of a longer list to exactly one chunk of a shorter list.
    """
    exponent = F.greatest(F.ceil(F.log2(F.col(size_col) / chunk_size)), F.lit(0))
    return F.pow(2, exponent).cast("int")


def _neighbor_chunks(
    edges: DataFrame, min_neighbors: int, chunk_size: int
) -> DataFrame:
    """Hash each vertex's ``size`` neighbours into chunks, each sorted by ascending degree."""
    pairs = materialize(neighbor_pairs(edges).select("src", "dst"))
    degrees = arcs(pairs).groupBy("vid").agg(F.count("*").alias("size"))
    chunk_id = F.pmod(F.hash("nbr"), _chunk_count("size", chunk_size))
    return (
        arcs(lookup_endpoints(pairs, degrees))
        .filter(F.col("size") >= min_neighbors)
        .groupBy("vid", "size", chunk_id.alias("chunk"))
        .agg(
            F.sort_array(F.collect_list(F.struct("nbr_size", "nbr")))["nbr"].alias(
                "nbrs"
            )
        )
    )


def _candidates(
    chunks: DataFrame,
    threshold: Fraction,
    hot_key_threshold: int,
    false_negative_rate: float,
) -> DataFrame:
    """Generate candidate pairs ``small, large`` that pass the prefix and positional filters."""
    size = F.col("size")
    # A position in a chunk never exceeds the position in the full list, so "left" is an upper bound.
    entries = chunks.select(
        "vid", "size", F.posexplode("nbrs").alias("place", "nbr")
    ).select("nbr", "vid", "size", (size - F.col("place")).alias("left"))
    remaining = F.col("left")
    prefix_entries = entries.filter(
        _meets_jaccard_threshold(remaining, size, remaining, threshold)
    )
    hot_keys = (
        prefix_entries.groupBy("nbr")
        .agg((F.count("*") > hot_key_threshold).alias("crowded"))
        .filter("crowded")
    )
    prefix_entries = materialize(lookup(prefix_entries, hot_keys, "nbr", "left"))

    hot_entries = prefix_entries.filter("crowded")
    bands = _band_keys(
        chunks.join(hot_entries, "vid", "left_semi"), threshold, false_negative_rate
    )
    banded = lookup(hot_entries, materialize(bands), "vid").withColumn(
        "band", F.explode("bands")
    )
    keyed = banded.drop("bands").unionByName(
        prefix_entries.filter("crowded IS NULL").withColumn("band", F.lit(0))
    )

    def select_join_side(df: DataFrame, side: str) -> DataFrame:
        projected = df.select("nbr", "band", "vid", "size", "left")
        return projected.toDF("nbr", "band", side, f"{side}_size", f"{side}_left")

    small_side = select_join_side(
        keyed.filter(_meets_jaccard_threshold(remaining, size, size, threshold)),
        "small",
    )
    max_overlap = F.least("small_left", "large_left")
    return (
        small_side.join(select_join_side(keyed, "large"), ["nbr", "band"])
        .filter("(small_size, small) < (large_size, large)")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("small_size"), F.col("large_size"), threshold
            )
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _band_keys(
    chunks: DataFrame, threshold: Fraction, false_negative_rate: float
) -> DataFrame:
    """Compute each vertex's MinHash band keys as ``vid, bands``.

    Uses enough bands that two lists at the similarity threshold share a key with probability at
    least ``1 - false_negative_rate``.
    """

    def count_required_bands(hashes_per_band: int) -> int:
        match_probability = min(
            float(threshold) ** hashes_per_band, 1 - false_negative_rate
        )
        return math.ceil(math.log(false_negative_rate) / math.log1p(-match_probability))

    # Use fewer hashes per band at low thresholds, which would otherwise need thousands of bands.
    band_sizes = range(_HASHES_PER_BAND, 0, -1)
    hashes_per_band = next(
        (n for n in band_sizes if count_required_bands(n) <= _MAX_BANDS), 1
    )
    band_number = F.explode(
        F.sequence(F.lit(1), F.lit(count_required_bands(hashes_per_band)))
    )
    min_hashes = [
        F.min(F.xxhash64("nbr", "number", F.lit(hash_idx)))
        for hash_idx in range(hashes_per_band)
    ]
    return (
        chunks.withColumn("number", band_number)
        .select("vid", "number", F.explode("nbrs").alias("nbr"))
        .groupBy("vid", "number")
        .agg(F.xxhash64(*min_hashes).alias("band"))
        .groupBy("vid")
        .agg(F.collect_list("band").alias("bands"))
    )


def _count_common_neighbors(
    candidates: DataFrame, chunks: DataFrame, chunk_size: int
) -> DataFrame:
    """Count each candidate pair's common neighbours by intersecting their lists chunk by chunk."""
    chunk_id = F.explode(
        F.sequence(F.lit(0), _chunk_count("large_size", chunk_size) - 1)
    )
    chunk_pairs = candidates.withColumn("large_chunk", chunk_id).withColumn(
        "small_chunk", F.col("large_chunk") % _chunk_count("small_size", chunk_size)
    )
    for side in ("small", "large"):
        side_chunks = chunks.select("vid", "chunk", "nbrs").toDF(
            side, f"{side}_chunk", f"{side}_nbrs"
        )
        chunk_pairs = lookup(chunk_pairs, side_chunks, [side, f"{side}_chunk"])
    overlap = F.size(F.array_intersect("small_nbrs", "large_nbrs"))
    return chunk_pairs.groupBy(*candidates.columns).agg(F.sum(overlap).alias("common"))
