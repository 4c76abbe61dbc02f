"""Near-duplicate detection using circulant MinHash LSH with exact Jaccard verification.

Candidate pairs are never materialized, since one duplicate group may hold a third of the corpus:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Overlapping LSH buckets are grouped into a *family*, so each text is shuffled about once rather
   than once per band or candidate. Each bucket belongs to exactly one family.
3. Each family is verified in *tiles* of bounded size. A tile compares documents that share a bucket
   and are not yet connected, and returns a spanning forest. Large families are hash-partitioned
   into blocks, and each block shares a tile with the next, which connects a large cluster of
   near-duplicates in linear time.
4. If a bucket in a large family still spans several components, all documents outside the family's
   largest component are compared with the rest, tile by tile, so every candidate pair is resolved.
   Only this step is quadratic, in the number of documents that are similar but not linked.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kith.llm.expressions import index_range, or_empty
from kith.llm.frames import unnest_columns, nest_columns
from kith.llm.minhash import CirculantMinHash
from kith.llm.workers import prepare_workers
from kith.operators.joins import lookup
from kith.plans.components import connected_components
from kith.runtime.scratch import release_scratch, materialize, materialize_with_metrics
from kith.runtime.settings import fits_broadcast

_LINKABLE = "n_shingles > 0 AND doc_id IS NOT NULL"
_MEMBERSHIP_KEYS = ["family", "doc_id"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    A block holds about ``block_documents`` documents or ``block_shingles`` shingles, whichever is
    reached first. These limits bound per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    minhash: CirculantMinHash = CirculantMinHash()
    block_documents: int = 128
    block_shingles: int = 200_000

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every ``doc_id, text`` row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Null, empty or blank text has no shingles and no links. A row with a null id has no links, gets
    a null ``component_id``, and is kept. Rows sharing an id are treated as one document with the
    links of all their texts. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, settings.minhash), _SKETCH_SCHEMA)
    )
    linkable = sketches.filter(_LINKABLE)
    distinct_sets = materialize(
        linkable.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )
    canonical_ids = distinct_sets.selectExpr("digest", "doc_id AS dst")
    exact_links = lookup(
        linkable.selectExpr("digest", "doc_id AS src"), canonical_ids, "digest"
    )
    near_links = _find_verified_links(
        _build_memberships(distinct_sets, texts, settings), settings
    )
    components = _components(
        near_links.union(exact_links.filter("src != dst").select("src", "dst"))
    )
    release_scratch(distinct_sets)

    return lookup(sketches, components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all input columns.

    Kept rows with the same id and text are deduplicated to the row that sorts first as a string.
    Documents with no words or a null id are always kept.
    """
    groups = near_duplicate_groups(docs, settings).filter(_LINKABLE)
    counts = groups.groupBy("doc_id", "kept").count()
    dup_ids = _materialize_for_join(
        counts.filter("NOT kept OR count > 1").drop("count"), columns=2
    )
    unique_docs = docs.join(dup_ids, "doc_id", "left_anti").select(docs["*"])
    if dup_ids.filter("kept").isEmpty():
        return unique_docs
    dups = nest_columns(docs, doc_id=F.col("doc_id")).join(
        dup_ids.filter("kept"), "doc_id", "left_semi"
    )
    first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    return unique_docs.union(
        unnest_columns(dups.groupBy("doc_id", F.sha2("row.text", 256)).agg(first_row))
    )


def _materialize_for_join(df: DataFrame, columns: int) -> DataFrame:
    """Materialize a numeric table and broadcast it if small enough, to avoid shuffling texts."""
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    can_broadcast = fits_broadcast(df.sparkSession, metrics["rows"], columns)
    return F.broadcast(materialized) if can_broadcast else materialized


def _components(links: DataFrame) -> DataFrame:
    """Return the connected components of ``src, dst`` links as ``doc_id, component``."""
    edges = materialize(links)
    components = materialize(
        connected_components(edges).selectExpr("vid AS doc_id", "component")
    )
    release_scratch(edges)
    return components


def _compute_sketches(
    minhash: CirculantMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, buckets = [], [], []
        for text in batch["text"]:
            hashes = minhash.shingle_hashes(text.as_py())
            sizes.append(len(hashes))
            digests.append(xxh3_128_digest(hashes))
            buckets.append(minhash.buckets(hashes) if len(hashes) else None)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _build_memberships(
    distinct_sets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return a row per document and family, with the document's text and buckets in that family.

    ``load`` is the fraction of a block the document occupies, and ``blocks`` is the number of
    blocks the family needs.
    """
    entries = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    members = materialize(
        lookup(entries, id_ranges.filter("first < last").drop("last"), "bucket")
    )

    # The family id is the smallest id within two bucket hops, so it cannot chain across the corpus.
    leaders = members.groupBy("doc_id").agg(F.min("first").alias("leader"))
    with_leaders = lookup(members, leaders, "doc_id")
    bucket_families = with_leaders.groupBy("bucket").agg(
        F.min("leader").alias("family")
    )
    shingle_load = F.max("n_shingles") / settings.block_shingles
    load = F.greatest(shingle_load, F.lit(1 / settings.block_documents))
    memberships = materialize(
        lookup(members, bucket_families, "bucket")
        .groupBy(*_MEMBERSHIP_KEYS)
        .agg(
            F.collect_set("bucket").alias("buckets"),
            load.cast("decimal(18, 9)").alias("load"),
        )
    )
    release_scratch(members)

    families = memberships.groupBy("family").agg(
        F.ceil(F.sum("load")).cast("long").alias("blocks")
    )
    member_texts = texts.join(
        _materialize_for_join(memberships.select("doc_id"), columns=1),
        "doc_id",
        "left_semi",
    )
    return lookup(memberships, families, "family").join(member_texts, "doc_id")


def _find_verified_links(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``src, dst`` links with the same connectivity as all similar same-bucket pairs."""
    members, metrics = materialize_with_metrics(
        members, in_large_families=F.count_if(F.col("blocks") > 1)
    )
    block = _block_id(F.col("blocks"))
    tile_ids = F.array_distinct(F.array(block, (block + 1) % F.col("blocks")))
    tiles = members.withColumns({"component": F.col("doc_id"), "asks": F.lit(True)})
    links = materialize(
        _compare_in_tiles(tiles.withColumn("tile", F.explode(tile_ids)), settings)
    )
    if metrics["in_large_families"]:
        links = links.union(
            _find_remaining_links(members.filter("blocks > 1"), links, settings)
        )
    release_scratch(members)
    return links.select("src", "dst")


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _find_remaining_links(
    members: DataFrame, links: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Verify pairs in large families that shared no tile and are not connected by ``links``."""
    components = _components(
        lookup(links, members.select("family").distinct(), "family", "left_semi")
    )
    members = lookup(members, components, "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    entries = members.select(
        "family", "doc_id", "component", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    unresolved, metrics = materialize_with_metrics(
        lookup(entries, buckets.filter("mixed"), "bucket")
        .select(*_MEMBERSHIP_KEYS)
        .distinct(),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        release_scratch(components, unresolved)
        return links.limit(0)

    members = materialize(
        _filter_by_shingle_overlap(members.join(unresolved, _MEMBERSHIP_KEYS), settings)
    )
    component_loads = members.groupBy("family", "component").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("family").agg(
        F.expr("max(struct(load, component)).component AS main"),
        F.expr("bigint(ceil(sum(load) - max(load))) AS tile_rows"),
        F.expr("bigint(ceil(sum(load))) AS tile_columns"),
    )
    n_rows = F.col("tile_rows")
    n_cols = F.col("tile_columns")
    row_tiles = F.transform(
        index_range(n_cols), lambda col: _block_id(n_rows) * n_cols + col
    )
    col_tiles = F.transform(
        index_range(n_rows), lambda row: row * n_cols + _block_id(n_cols)
    )
    with_layout = lookup(members, layout, "family")
    probes = with_layout.filter("component != main").withColumn(
        "tile", F.explode(row_tiles)
    )
    candidates = with_layout.withColumn("tile", F.explode(col_tiles))
    tiles = probes.selectExpr("*", "true AS asks").union(
        candidates.selectExpr("*", "false")
    )
    new_links = materialize(_compare_in_tiles(tiles, settings))
    release_scratch(components, unresolved, members)
    return new_links


def _filter_by_shingle_overlap(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Prune documents that share too few shingles with their whole family to reach the threshold.

    The bound is exact and avoids comparing documents that merely quote the same passage.
    """

    @F.arrow_udf("array<long>")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        hashes = [
            settings.minhash.shingle_hashes(text.as_py()).view(np.int64)
            for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    numer, denom = settings.ratio
    # Spark would evaluate a deterministic UDF twice, in two workers, to check for empty arrays.
    hashed = members.select(
        *_MEMBERSHIP_KEYS, shingle_hashes.asNondeterministic()("text").alias("hashes")
    )
    shingles = hashed.selectExpr(
        *_MEMBERSHIP_KEYS, "bigint(size(hashes)) AS size", "explode(hashes) AS hash"
    )
    shingle_counts = shingles.groupBy("family", "hash").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    low_overlap = (
        shingle_counts.filter("holders = 1")
        .groupBy(*_MEMBERSHIP_KEYS, "size")
        .agg(F.count("*").alias("own"))
        .filter(f"{denom} * (size - own) < {numer} * size")
    )
    # The bound only holds for a single text, so ids with multiple texts are never pruned.
    single_text = members.groupBy(*_MEMBERSHIP_KEYS).count().filter("count = 1")
    return members.join(
        low_overlap.join(single_text, _MEMBERSHIP_KEYS), _MEMBERSHIP_KEYS, "left_anti"
    )


def _compare_in_tiles(tiles: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        src, dst = (
            np.array(list(_spanning_links(tile, settings)), np.int64).reshape(-1, 2).T
        )
        return pa.table(
            {"family": pa.repeat(tile["family"][0], len(src)), "src": src, "dst": dst}
        )

    inputs = tiles.select("family", "tile", "component", "asks", "buckets", "text")
    return inputs.groupBy("family", "tile").applyInArrow(
        compare, "family long, src long, dst long"
    )


def _spanning_links(
    tile: pa.Table, settings: NearDuplicateSettings
) -> Iterator[tuple[int, int]]:
    """Yield the links of a spanning forest over a tile's components.

    Components are merged when a probe row (``asks``) is similar to a row in one of its buckets.
    """
    numer, denom = settings.ratio
    component = tile["component"].to_numpy().copy()
    buckets = _EncodedSets(tile["buckets"].to_pylist())
    shingles = _EncodedSets(
        settings.minhash.shingles(text.as_py()) for text in tile["text"]
    )
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        candidates = np.flatnonzero(component != component[row])
        candidates = candidates[buckets.common(row, candidates) > 0]
        overlap = shingles.common(row, candidates)
        is_match = denom * overlap >= numer * (
            shingles.sizes[row] + shingles.sizes[candidates] - overlap
        )
        to_merge = np.unique(component[candidates[is_match]])
        yield from ((component[row], other) for other in to_merge)
        component[np.isin(component, to_merge)] = component[row]


class _EncodedSets:
    """Dictionary-encoded sets that support vectorized one-to-many intersection counts."""

    def __init__(self, sets: Iterable[Iterable[Hashable]]):
        codes: dict[Hashable, int] = {}
        self._sets = [
            np.array(
                [codes.setdefault(element, len(codes)) for element in elements],
                np.int32,
            )
            for elements in sets
        ]
        self._marked = np.zeros(len(codes), bool)
        self.sizes = np.array([len(elements) for elements in self._sets], np.int64)

    def common(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the set at ``index`` with each of ``others``."""
        if not len(others):
            return np.empty(0, np.int64)
        self._marked[self._sets[index]] = True
        hits = self._marked[
            np.concatenate([self._sets[other] for other in others.tolist()])
        ]
        self._marked[self._sets[index]] = False
        return np.diff(
            np.flatnonzero(hits).searchsorted(np.cumsum(self.sizes[others])), prepend=0
        )
