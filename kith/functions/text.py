"""Strict parsing of the fields in a text line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding characters are U+0000 to U+0020: the space and all control characters below it.
_PADDING = "".join(map(chr, range(0x21)))
_PADDED_INTEGER = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"


def trim_padding(text: Column) -> Column:
    """Strip all characters up to U+0020 from both ends; ``trim`` alone strips only spaces."""
    return F.btrim(text, F.lit(_PADDING))


def parse_integer(text: Column) -> Column:
    """Parse an ASCII integer with optional sign and padding; null if invalid or over 64 bits."""
    return F.when(text.rlike(_PADDED_INTEGER), text.try_cast("bigint"))
