"""Shared DataFrame helpers for column nesting, running totals and labelled sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nest_columns(rows: DataFrame, **own: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``own``."""
    return rows.select(
        F.struct("*").alias("row"), *(col.alias(name) for name, col in own.items())
    )


def unnest_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse :func:`nest_columns`, keeping ``result_cols``, which replace same-named inputs."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in fields), *result_cols
    )


def with_running_total(
    rows: DataFrame,
    group_col: str,
    id_cols: Sequence[Column | str],
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add a per-group running total of ``size`` that excludes the current row.

    Rows are ordered by a hash of ``id_cols``, independent of input order and partitioning. Each
    group is split into hash ranges (*stripes*), about one per shuffle partition. Only the stripe
    totals are combined in a single task, so groups can be of any size. ``rows`` is scanned twice.
    """
    stripe_bits = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    striped = rows.withColumns(
        {"_draw": F.xxhash64(*id_cols), "_size": size.cast("long")}
    )
    striped = striped.withColumn("_stripe", F.shiftright("_draw", 64 - stripe_bits))

    def sum_preceding(window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_size").over(frame) - F.col("_size")

    stripe_totals = striped.groupBy(group_col, "_stripe").agg(
        F.sum("_size").alias("_size")
    )
    stripe_offsets = stripe_totals.select(
        group_col,
        "_stripe",
        sum_preceding(Window.partitionBy(group_col).orderBy("_stripe")).alias("_start"),
    )
    row_offset = sum_preceding(
        Window.partitionBy(group_col, "_stripe").orderBy("_draw", *id_cols)
    )
    joined = striped.join(stripe_offsets, [group_col, "_stripe"])
    return joined.select(
        *rows.columns, (F.col("_start") + row_offset).alias(output_col)
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows: int,
    per_class: bool = False,
) -> DataFrame:
    """Sample up to ``rows`` documents, in total or per class, as ``doc_id, label, text``.

    Labels are sampled by a hash of the id. Null ids and labels other than 0 or 1 are ignored.
    Duplicate ids resolve to the largest sampled label and the last text in sort order.
    """
    valid = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()

    def sample_labels(*classes: int) -> DataFrame:
        return (
            valid.filter(F.col("label").isin(*classes))
            .orderBy(F.xxhash64("doc_id"))
            .limit(rows)
        )

    sampled = (
        sample_labels(0).union(sample_labels(1)) if per_class else sample_labels(0, 1)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id").agg(
        F.max("label").alias("label"),
        F.coalesce(F.max("text"), F.lit("")).alias("text"),
    )
