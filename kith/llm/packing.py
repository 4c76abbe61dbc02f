"""Pack documents into fixed-length sequences by solving a cutting-stock problem.

A document is split only if it is longer than a sequence. Spark counts the chunks by length, a
linear program over that histogram selects cutting patterns (:mod:`kith.llm.cutting_stock`), and
the chunks of each length are ranked and assigned to the pattern slots of that length.
Only the histogram, with at most one row per possible length, is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.cutting_stock import CuttingPlan, plan_cuts
from kith.llm.expressions import or_empty
from kith.llm.frames import unnest_columns, nest_columns, with_running_total
from kith.llm.tokens import Encoder, encoder_for
from kith.llm.workers import prepare_workers
from kith.runtime.scratch import materialize
from kith.runtime.session import create_small_dataframe

ID_TYPE = np.dtype("<u4")

_TOKENIZE_BATCH_BYTES = 2**20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, abreast long, first_sequence long, at long"


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``eos_id``, and split every ``sequence_length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids`` for each chunk, with the token ids encoded as
    :data:`ID_TYPE` bytes. A null or empty text yields one chunk containing ``eos_id``. Every row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                yield _tokenize_and_chunk(
                    sub_batch,
                    encoder_for(tokenizer_broadcast.value),
                    sequence_length,
                    eos_id,
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), or_empty("text").alias("text"))
    return texts_df.mapInArrow(chunk_batches, _PIECE_SCHEMA)


def assign_sequences(chunks: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` to ``doc_id, start, length`` rows.

    Chunks of equal length are ranked by a hash of ``doc_id`` and ``start``, so the result does not
    depend on the partitioning. Duplicate rows each get a slot. Empty input yields no sequences.
    """
    nested_df = materialize(nest_columns(chunks, length=F.col("length").cast("long")))
    # The limit is safe: any extra row implies an invalid length, which the planner reports.
    histogram = nested_df.groupBy("length").count().limit(sequence_length + 1).collect()
    placements_df = create_small_dataframe(
        chunks.sparkSession,
        _iter_placements(plan_cuts(dict(histogram), sequence_length)),
        _PLACEMENT_SCHEMA,
    )

    ranked_df = with_running_total(
        nested_df, "length", ["row.doc_id", "row.start"], F.lit(1), "rank"
    )
    # Safe to broadcast: a plan has a few patterns per possible length, regardless of corpus size.
    joined_df = ranked_df.join(F.broadcast(placements_df), "length")
    assigned_df = joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV abreast AS sequence_id",
        "at + (rank - first_rank) % abreast * length AS offset",
    )
    return unnest_columns(assigned_df, "sequence_id", "offset")


def assemble_sequences(
    assigned_df: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, chunk ``lengths`` and padded ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(token_ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
    )


def _split_batch(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries, since tokenizing needs many times the text's size in memory."""
    sub_batch_ids = (
        np.cumsum(pc.binary_length(docs["text"]).to_numpy()) // _TOKENIZE_BATCH_BYTES
    )
    _, start_indices, row_counts = np.unique(
        sub_batch_ids, return_index=True, return_counts=True
    )
    return map(docs.slice, start_indices.tolist(), row_counts.tolist())


def _tokenize_and_chunk(
    docs: pa.RecordBatch, encoder: Encoder, sequence_length: int, eos_id: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], eos_id).astype(
        ID_TYPE, copy=False
    )
    doc_tokens = np.diff(doc_offsets).astype(np.int64) + 1
    chunk_counts = -(-doc_tokens // sequence_length)
    doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
    start = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * sequence_length
    length = np.minimum(doc_tokens[doc_indices] - start, sequence_length)
    byte_offsets = (np.r_[0, np.cumsum(length)] * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _iter_placements(plan: CuttingPlan) -> Iterator[tuple[int, ...]]:
    """Yield each pattern's lengths with their rank range, chunks per sequence, first sequence and offset."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, num_sequences in plan.patterns.items():
        offset = 0
        for length, num_chunks in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_sequences * num_chunks, num_chunks, sequence_id, offset
            next_rank[length] += num_sequences * num_chunks
            offset += length * num_chunks
        sequence_id += num_sequences
