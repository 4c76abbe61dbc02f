"""Text edge lists: one ``src <delimiter> dst [<delimiter> weight]`` per line, without a header."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.errors import InvalidLineError
from kith.functions.text import parse_integer, trim_padding
from kith.operators.joins import lookup
from kith.runtime.scratch import release_scratch, materialize

_ERROR_MESSAGE_PREFIX = "invalid input line: "


@dataclass(frozen=True)
class EdgeListFormat:
    """Parsing options for a text edge list.

    ``divider`` is the field delimiter regex. Endpoints are parsed as integers unless ``to_id`` is
    given, which maps each trimmed endpoint field to a bigint, or to null to reject the line.
    ``line_break`` is the line separator and defaults to CR, LF or CRLF.
    """

    divider: str = "\t"
    to_id: Callable[[Column], Column] | None = None
    line_break: str | None = None

    def endpoint(self, field: Column) -> Column:
        """Parse an endpoint field into a vertex id."""
        return (
            self.to_id(trim_padding(field)).cast("bigint")
            if self.to_id
            else parse_integer(field)
        )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files as ``line_id, file_name, line``.

    ``line_id`` is the sort key for lines within a file: a struct of the input split's byte offset
    and an id that increases monotonically within the split.
    """
    line_id = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(path, lineSep=line_sep).select(
        line_id.alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def parse_lines(lines: DataFrame, form: EdgeListFormat = EdgeListFormat()) -> DataFrame:
    """Parse the ``line`` column of a batch or stream, adding ``src, dst, w`` and ``reason``.

    ``reason`` is ``field_count`` unless there are two or three fields, ignoring trailing empty
    ones. It is ``number`` if a field cannot be parsed, and null for a valid edge.
    The raw ``line`` is retained only for rejected rows.
    """
    fields = F.col("_fields")
    src, dst, w = (F.coalesce(F.get(fields, index), F.lit("")) for index in range(3))
    extra_fields = F.array_join(F.slice(fields, 4, F.size(fields)), "")
    parsed = F.struct(
        form.endpoint(src).alias("src"),
        form.endpoint(dst).alias("dst"),
        F.when(w == "", 1).otherwise(parse_integer(w)).alias("w"),
        (((dst != "") | (w != "")) & (extra_fields == "")).alias("_well_shaped"),
    )
    parse_failed = F.col("src").isNull() | F.col("dst").isNull() | F.col("w").isNull()
    reason = F.when(~F.col("_well_shaped"), "field_count").when(parse_failed, "number")
    # The generator blocks predicate pushdown, so each line is split and parsed only once.
    return (
        lines.withColumn("_fields", F.split("line", form.divider))
        .select(*lines.columns, F.inline(F.array(parsed)))
        .withColumns(
            {"reason": reason, "line": F.when(reason.isNotNull(), F.col("line"))}
        )
        .drop("_well_shaped")
    )


def select_valid_edges(parsed: DataFrame) -> DataFrame:
    """Return the edges from successfully parsed lines."""
    return parsed.filter("reason IS NULL").drop("file_name", "line", "reason")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines, each with an error ``message`` containing the full line."""
    rejected = parsed.filter("reason IS NOT NULL")
    with_message = rejected.withColumn(
        "message", F.concat(F.lit(_ERROR_MESSAGE_PREFIX), "line")
    )
    return with_message.drop("line", "src", "dst", "w")


def quarantine_rejects(
    parsed: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write the rejected lines to ``folder`` and return them, flagging the first in each file.

    With ``strict``, any rejected line raises ``InvalidLineError`` and nothing is written.
    """
    if strict and (
        first := select_rejected_lines(parsed).orderBy("file_name", "line_id").first()
    ):
        raise InvalidLineError(first["message"])
    rejected = materialize(select_rejected_lines(parsed), folder)
    first_line_ids = rejected.groupBy("file_name").agg(
        F.min("line_id").alias("first_id")
    )
    return lookup(rejected, first_line_ids, "file_name").select(
        *rejected.columns, F.expr("line_id = first_id AS first_in_file")
    )


@contextmanager
def loaded_edges(
    lines: DataFrame,
    quarantine: str,
    form: EdgeListFormat = EdgeListFormat(),
    strict: bool = False,
    with_line_ids: bool = False,
) -> Iterator[DataFrame]:
    """Parse ``line_id, file_name, line`` once, quarantine invalid lines and yield the valid edges.

    The edges are readable only inside the ``with`` block; their scratch files are released on exit.
    """
    reject_only_cols = ["file_name"] if with_line_ids else ["file_name", "line_id"]
    null_if_valid = {
        name: F.when(F.col("reason").isNotNull(), F.col(name))
        for name in reject_only_cols
    }
    parsed = materialize(parse_lines(lines, form).withColumns(null_if_valid))
    try:
        quarantine_rejects(parsed, quarantine, strict)
        yield select_valid_edges(parsed).drop(*reject_only_cols)
    finally:
        release_scratch(parsed)


def import_edges(
    lines: DataFrame,
    folder: str,
    form: EdgeListFormat = EdgeListFormat(),
    strict: bool = False,
) -> DataFrame:
    """Parse lines into the ``edges`` and ``quarantine`` tables in ``folder``; return the edges."""
    with loaded_edges(
        lines, f"{folder}/quarantine", form, strict, with_line_ids=True
    ) as edges:
        return materialize(edges, f"{folder}/edges")
