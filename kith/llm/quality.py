"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Statistics and rules are built-in Spark expressions, so filtering is a single scan with no shuffle
and no Python on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.decision_list import DecisionList, learn_decision_list
from kith.llm.frames import unnest_columns, nest_columns, sample_labelled_docs
from kith.llm.text_statistics import text_counts, text_ratios


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000
) -> DecisionList:
    """Fit a decision list that rejects ``doc_id, text`` rows whose ``doc_id, quality`` label is 0.

    Statistics are collected for at most ``sample_rows`` full documents. The sample preserves the
    class distribution, so each rule's precision generalizes to the corpus. Null labels are ignored.
    If either class has no examples, the list is empty and rejects nothing.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", sample_rows)
    ratios = text_ratios(F.col("counts"))
    counts_df = sample_df.select("doc_id", "label", text_counts("text").alias("counts"))
    rows = sorted(
        counts_df.select(F.hash("doc_id"), "label", *ratios.values()).collect()
    )
    _, label, *features = np.array(rows, float).reshape(-1, 2 + len(ratios)).T
    return learn_decision_list(dict(zip(ratios, features, strict=True)), label == 0)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeated_percent: int = 30,
) -> DataFrame:
    """Add the :func:`text_counts` of ``text``, ``base_failed``, ``kept`` and ``rule`` to every row.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    repeated words. ``rule`` is the first matching learned rule. ``kept`` is true if neither applies.
    """
    counts = F.col("counts")
    counts_df = nest_columns(docs, counts=text_counts("text"))
    is_repetitive = 100 * counts.n_repeat_words > max_repeated_percent * counts.n_words
    flagged_df = counts_df.select(
        "row",
        "counts.*",
        ((counts.n_words < min_words) | is_repetitive).alias("base_failed"),
        rules.first_match(text_ratios(counts)).alias("rule"),
    ).withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    return unnest_columns(
        flagged_df,
        *counts_df.schema["counts"].dataType.names,
        "base_failed",
        "kept",
        "rule",
    )
