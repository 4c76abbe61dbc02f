"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

Where a result can be fully or partly expressed in plain SQL, the equivalent DuckDB SQL is defined
next to the query and used by the tests as a reference implementation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.expressions import or_empty
from kith.llm.mixing import MixSettings, mix_pieces, tempered_weights
from kith.llm.near_duplicates import NearDuplicateSettings, near_duplicate_groups
from kith.llm.neighbours import build_index, nearest_neighbours
from kith.llm.packing import chunk_documents, assign_sequences
from kith.llm.quality import fit_quality_rules, apply_quality_rules
from kith.llm.secrets import PATTERNS, scan_secrets
from kith.llm.sharding import shard_documents
from kith.llm.toxicity import fit_toxicity, score_toxicity
from kith.llm.urls import UrlRule, filter_urls
from kith.runtime.scratch import materialize
from kith.sources.tables import read_table

SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``labels`` that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def default_tokenizer() -> str:
    """Return the path to the byte-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "flagged_windows"
    )


URL_RULES_SQL = """
WITH rules(verdict, on_host, on_path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, on_host || on_path AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || on_host) AND starts_with(path, on_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the site rules, falling back to templates inferred from them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the chunks with checksums."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return assign_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% five-word shingle similarity and keep one per group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, NearDuplicateSettings(threshold=0.85))


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
spans AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS span
    FROM placed),
twins AS (
    SELECT doc_id, start FROM spans WHERE len(span) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, span) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM twins) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected by fixed and learned rules, and report the matching rule."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = apply_quality_rules(
        docs, fit_quality_rules(docs, training_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return flagged_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = shard_documents(
        docs, 40, ["doc_id", F.crc32(or_empty("text")).alias("text_crc32")]
    )
    balance_metric_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric_expr,
        "shard",
        "slot",
        grown_shard_expr,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", span_strings)

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a slot in a data mix weighted by temperature-scaled source size."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.selectExpr("doc_id", "source", "bigint(length(text)) AS n_chars")
    )
    return mix_pieces(
        sizes_df,
        tempered_weights(sizes_df, size="n_chars"),
        MixSettings(size="n_chars"),
    )
