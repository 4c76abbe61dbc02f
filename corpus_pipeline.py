"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last returns the same columns as its
input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.mixing import MixSettings, take_mix, tempered_weights
from kith.llm.near_duplicates import drop_near_duplicates
from kith.llm.packing import chunk_documents, assign_sequences
from kith.llm.queries import default_tokenizer, training_labels
from kith.llm.secrets import redact_secrets
from kith.llm.toxicity import drop_toxic, fit_toxicity
from kith.runtime.scratch import release_scratch, materialize_result
from kith.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keeps all documents if there are no training labels."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from ``text`` and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled share of ``n_chars``, dropping excess documents."""
    return take_mix(
        docs, tempered_weights(docs, size="n_chars"), MixSettings(size="n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a 1024-token sequence."""
    packed_df = assign_sequences(chunk_documents(docs, default_tokenizer()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release_scratch(previous_docs)
    return docs
