"""Superstep execution over cached partitions that exchange integer columns through a shuffle.

Rows for the same target partition are packed into one compressed message, at a few bytes per row.
Every result retains its lineage, so Spark can recompute partitions after an executor is lost.
"""

from __future__ import annotations

import gc
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from kith.functions.arrays import narrowed, find_run_starts

# (target partition, message kind, row count, payload)
Message = tuple[int, str, int, bytes]

_ROWS_PER_CHUNK = 500_000
_COUNTS = "counts"

# Workers run GC after every task, and scanning all loaded modules takes longer than a late superstep.
_freeze_gc_once = cache(gc.freeze)


def build_messages(
    kind: str, targets: np.ndarray, *columns: np.ndarray
) -> list[Message]:
    """Build one compressed message per target partition, preserving row order within each."""
    order = narrowed(targets).argsort(kind="stable")
    targets, rows = targets[order], np.stack(
        [col[order] for col in columns], axis=1, dtype="<i8"
    )
    # Transposing groups bytes by significance, so constant bytes compress to almost nothing.
    row_bytes = rows.view(np.uint8)
    codec = pa.Codec("zstd", 1)
    return [
        (
            int(targets[lo]),
            kind,
            hi - lo,
            codec.compress(row_bytes[lo:hi].T.copy(), asbytes=True),
        )
        for lo, hi in pairwise([*find_run_starts(targets).tolist(), len(targets)])
    ]


@dataclass(frozen=True)
class Inbox:
    """Messages received by partition ``number``. The first field of each is its source partition."""

    number: int
    arrived: Sequence[Message]

    def read(self, kind: str, num_columns: int) -> list[np.ndarray]:
        """Decode ``kind`` messages into an ascending sender column plus ``num_columns`` columns."""
        messages = sorted(self.only(kind).arrived)
        codec = pa.Codec("zstd")
        row_counts = [num_rows for _, _, num_rows, _ in messages]
        row_bytes = np.empty((sum(row_counts), 8 * num_columns), np.uint8)
        offset = 0
        for _, _, num_rows, payload in messages:
            raw = np.frombuffer(
                codec.decompress(payload, num_rows * 8 * num_columns), np.uint8
            )
            row_bytes[offset : offset + num_rows] = raw.reshape(-1, num_rows).T
            offset += num_rows
        senders = np.array([message[0] for message in messages], np.int64).repeat(
            row_counts
        )
        return [senders, *row_bytes.view("<i8").T]

    def only(self, kind: str) -> Inbox:
        """Return an inbox filtered to messages of the given kind."""
        return Inbox(
            self.number, [message for message in self.arrived if message[1] == kind]
        )


@dataclass(frozen=True)
class SuperstepResult:
    """A partition's new state (``keeps``), outgoing messages (``sends``) and counters (``counts``)."""

    keeps: Any
    sends: Sequence[Message] = ()
    counts: dict = field(default_factory=dict)


def run_superstep(work: Callable[..., SuperstepResult], *inputs: RDD) -> RDD:
    """Apply ``work`` to each partition's previous states and :class:`Inbox`, and cache the result.

    All inputs share one partitioner, so their union aligns partitions without a shuffle.
    """
    unioned = inputs[0].context.union(inputs)
    results = unioned.mapPartitionsWithIndex(
        partial(_run_partition, work), preservesPartitioning=True
    )
    return results.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _run_partition(
    work: Callable[..., SuperstepResult], number: int, items: Iterable
) -> Iterator[SuperstepResult]:
    _freeze_gc_once()
    states, messages = [], []
    for item in items:
        if isinstance(item, SuperstepResult):
            states.append(item.keeps)
        else:
            messages.append(item[1])
    yield work(*states, Inbox(number, messages))


def shuffle_messages(results: RDD) -> RDD:
    """Shuffle a superstep's messages to their target partitions and its counters to partition 0."""

    def emit_messages(
        number: int, items: Iterable[SuperstepResult]
    ) -> Iterator[tuple[int, Message]]:
        for result in items:
            yield from ((target, (number, *rest)) for target, *rest in result.sends)
            if result.counts:
                yield 0, (number, _COUNTS, 0, pickle.dumps(result.counts))

    return _partition_by_key(
        results.mapPartitionsWithIndex(emit_messages), results.getNumPartitions()
    )


def collect_counters(messages: RDD) -> Counter:
    """Trigger the superstep upstream of a :func:`shuffle_messages` RDD and sum its counters.

    The next superstep reuses the shuffle output, so no partition is reread just for its counters.
    """

    def sum_counters(items: Iterable[tuple[int, Message]]) -> list[Counter]:
        counts: Counter = Counter()
        for _, (_, kind, _, payload) in items:
            if kind == _COUNTS:
                counts.update(pickle.loads(payload))
        return [counts]

    return messages.context.runJob(messages, sum_counters, [0])[0]


def build_message_table(
    df: DataFrame, route: Callable[..., Sequence[Message]]
) -> DataFrame:
    """Apply ``route`` to a DataFrame of bigint columns and return one row per message."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_batches(batches):
            if messages := route(*(column.to_numpy() for column in table.columns)):
                yield pa.record_batch(
                    [*map(pa.array, zip(*messages, strict=True))],
                    ["to", "kind", "size", "content"],
                )

    return df.mapInArrow(
        encode_batches, "`to` bigint, kind string, size bigint, content binary"
    )


def shuffle_table_messages(
    df: DataFrame, route: Callable[..., Sequence[Message]], num_partitions: int
) -> RDD:
    """Shuffle the messages from :func:`build_message_table` to their target partitions."""
    messages = build_message_table(df, route).rdd
    pair_rdd = messages.map(lambda row: (row[0], (0, row[1], row[2], bytes(row[3]))))
    return _partition_by_key(pair_rdd, num_partitions)


def _partition_by_key(pair_rdd: RDD, num_partitions: int) -> RDD:
    # A shuffled RDD holds pickled batches like any other, but declares a different serializer.
    # Rewrap it with the default one so a union does not reserialize it in an extra Python worker.
    return RDD(
        pair_rdd.partitionBy(num_partitions)._jrdd,
        pair_rdd.context,
        pair_rdd.context.serializer,
    )


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
