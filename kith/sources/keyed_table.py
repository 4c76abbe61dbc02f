"""Keyed Parquet tables updated through named, idempotent batches.

Each batch is written to a new folder and is committed once Spark writes its ``_SUCCESS`` marker.
The cost of an update therefore scales with the batch size, readers never see a partial update, and
a retried batch is skipped. Batches are periodically compacted into one folder. The table is only
rewritten as a snapshot once the changes reach a significant fraction of its size. Concurrent
writers are not supported.

Data is sorted by key and written in small pages, so point lookups read only a few pages.
"""

from __future__ import annotations

import operator
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kith.operators.joins import lookup
from kith.runtime import files
from kith.runtime.scratch import materialize

_CHANGES = "changes"
_FOLDED = "folded"
_SNAPSHOT = "snapshot"
_SNAPSHOT_CHANGE_RATIO = 0.25
_PAGE_ROWS = 1000
_BYTES_PER_LOOKUP = 128 * 2**10
_MAX_FILTER_KEYS = 2000

# Disable dictionary encoding: reading any page would require the column's entire dictionary.
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": _PAGE_ROWS,
    "parquet.enable.dictionary": False,
}


class _Version(NamedTuple):
    """A committed version folder, named ``<number>.<kind>.<batch>.<unique suffix>``."""

    number: int
    kind: str
    batch: str
    path: str

    @classmethod
    def at(cls, path: str) -> _Version:
        number, kind, batch, _ = path.rpartition("/")[2].split(".")
        return cls(int(number), kind, batch, path)


class KeyedTable(ABC):
    """Base class for a table at ``path`` with the DDL ``schema``. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_snapshot: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._values = [name for name in self._columns if name not in keys]
        self._batches_per_snapshot = batches_per_snapshot
        markers = files.glob_paths(spark, path, "*/_SUCCESS")
        self._versions = sorted(
            _Version.at(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def read(self) -> DataFrame:
        """Return the current rows. Later batches do not affect the returned DataFrame."""
        return self._read(None)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a prefix of the key."""
        return self._read(keys_df.distinct())

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which the caller can archive or delete."""
        current = self._current()
        return [version.path for version in self._versions if version not in current]

    @abstractmethod
    def _fold(self, changes: DataFrame) -> DataFrame:
        """Compact ``changes`` into one net change per key, including its ``_deleted`` flag."""

    @abstractmethod
    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes``, which also have ``_version`` and ``_deleted``, to ``snapshot``."""

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        meta_ddl = (
            "" if versions[0].kind == _SNAPSHOT else ", _version int, _deleted boolean"
        )
        return self._spark.read.schema(self._schema + meta_ddl).parquet(
            *[v.path for v in versions]
        )

    def _bytes(self, versions: Sequence[_Version]) -> int:
        return sum(files.size(self._spark, version.path) for version in versions)

    def _page_filter(self, keys_df: DataFrame) -> Column:
        """Build a page-skipping predicate on the first key column, if few values are requested."""
        max_keys = min(
            self._bytes(self._current()) // _BYTES_PER_LOOKUP, _MAX_FILTER_KEYS
        )
        first_key = F.col(self._keys[0])
        key_rows = (
            keys_df.select(first_key).distinct().take(max_keys + 1) if max_keys else []
        )
        if not 0 < len(key_rows) <= max_keys:
            return F.lit(True)
        # Parquet reduces a long IN list to a min/max range, so build a balanced OR tree instead.
        predicates = [first_key == value for (value,) in key_rows]
        while len(predicates) > 1:
            predicates = [reduce(operator.or_, pair) for pair in batched(predicates, 2)]
        return predicates[0]

    def _read(self, keys_df: DataFrame | None) -> DataFrame:
        page_filter = F.lit(True) if keys_df is None else self._page_filter(keys_df)

        def scan(versions: Sequence[_Version]) -> DataFrame:
            rows = self._scan(versions).filter(page_filter)
            return (
                rows
                if keys_df is None
                else lookup(rows, keys_df, keys_df.columns, "left_semi")
            )

        current = self._current()
        if not current:
            empty_df = self._spark.range(0).select(
                F.lit(None).cast(f"struct<{self._schema}>")
            )
            return empty_df.toDF("row").select("row.*").filter("false")
        snapshot = scan(current[:1])
        if len(current) == 1:
            return snapshot
        return self._merge(snapshot, scan(current[1:])).select(*self._columns)

    def _current(self) -> list[_Version]:
        """Return the latest snapshot, the latest compaction after it, and any later batches."""
        current: list[_Version] = []
        for version in self._versions:
            replace_from = {_SNAPSHOT: 0, _FOLDED: 1}.get(version.kind, len(current))
            current[replace_from:] = [version]
        return current

    def _apply(self, batch: str, rows: DataFrame, deleted: str = "false") -> None:
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"a batch name takes letters, digits, '_' and '-', unlike {batch!r}"
            )
        if any(version.batch == batch for version in self._versions):
            return
        if not self._versions:
            self._write(
                0,
                _SNAPSHOT,
                batch,
                rows.filter(f"NOT ({deleted})").select(*self._columns),
            )
            return
        next_version = self._versions[-1].number + 1
        meta_exprs = [f"{next_version} AS _version", f"({deleted}) AS _deleted"]
        self._write(
            next_version, _CHANGES, batch, rows.selectExpr(*self._columns, *meta_exprs)
        )
        snapshot, *changes = self._current()
        if len(changes) < self._batches_per_snapshot:
            return
        if self._bytes(changes) >= _SNAPSHOT_CHANGE_RATIO * self._bytes([snapshot]):
            self._write(next_version + 1, _SNAPSHOT, batch, self.read())
        else:
            merged = self._fold(self._scan(changes)).withColumn(
                "_version", F.lit(next_version + 1)
            )
            self._write(next_version + 1, _FOLDED, batch, merged)

    def _write(
        self, version_number: int, kind: str, batch: str, rows: DataFrame
    ) -> None:
        path = f"{self._path}/{version_number:09d}.{kind}.{batch}.{uuid.uuid4().hex}"
        materialize(rows.orderBy(*self._keys), path, _PARQUET_OPTIONS)
        self._versions.append(_Version(version_number, kind, batch, path))


class UpsertTable(KeyedTable):
    """A keyed table that keeps the latest row for each key."""

    def upsert(self, batch: str, rows: DataFrame, deleted: str = "false") -> None:
        """Upsert ``rows`` (one per key), deleting those that match the ``deleted`` predicate."""
        self._apply(batch, rows, deleted)

    def _fold(self, changes: DataFrame) -> DataFrame:
        latest = F.max(F.struct("_version", "_deleted", *self._values)).alias("newest")
        return changes.groupBy(*self._keys).agg(latest).select(*self._keys, "newest.*")

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = self._fold(changes).filter("NOT _deleted").select(*self._columns)
        return snapshot.join(changes, self._keys, "left_anti").unionByName(upserts)


class SumTable(KeyedTable):
    """A keyed table of bigint sums. Increments are appended without reading existing rows."""

    def add(self, batch: str, increments: DataFrame) -> None:
        """Add ``increments`` to the sums. Multiple rows per key are allowed."""
        self._apply(batch, self._summed(increments))

    def _fold(self, changes: DataFrame) -> DataFrame:
        return self._summed(changes).withColumn("_deleted", F.lit(False))

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._summed(snapshot.unionByName(changes.select(*self._columns)))

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys).agg(
            *[F.sum(name).alias(name) for name in self._values]
        )
