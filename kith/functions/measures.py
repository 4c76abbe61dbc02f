"""Column expressions for modularity and density.

Moves are chosen by comparing scores, so a single tie affected by rounding would change every later
cycle. Scores are scaled by the graph weight to keep them integers, which also makes them
independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(19,0)"
WIDE_PRODUCT = "decimal(38,0)"


def factor_type(magnitude: int) -> str:
    """Return the fastest type keeping :func:`excess_weight` exact for factors up to ``magnitude``."""
    return "bigint" if 2 * magnitude**2 < 2**63 else WIDE_INTEGER


def excess_weight(
    m: Column, edge_weight: Column, k: Column, total: Column, dtype: str = WIDE_INTEGER
) -> Column:
    """Compute ``m * edge_weight - k * total``: observed minus expected weight, scaled by ``m``.

    ``k`` and ``total`` are the weights of the two sides that the edge connects.
    """
    return m.cast(dtype) * edge_weight.cast(dtype) - k.cast(dtype) * total.cast(dtype)


def as_modularity(numerator: Column, m: Column) -> Column:
    """Divide an exact numerator by ``m**2``. This is the only inexact step."""
    return numerator.cast("double") / (m.cast("double") * m.cast("double"))


def plain_modularity(internal: Column, total: Column) -> Column:
    """Aggregate internal and total community degrees into modularity; null unless m is positive."""
    m = F.sum(total)
    wide_total = total.cast(WIDE_INTEGER)
    return F.when(
        m > 0, F.sum(internal) / m - as_modularity(F.sum(wide_total * wide_total), m)
    )


def pair_density(num_edges: Column, size: Column) -> Column:
    """Divide ``num_edges`` by the number of unordered pairs of ``size`` vertices; null if size < 2."""
    return F.when(size > 1, 2.0 * num_edges / (size.cast("double") * (size - 1)))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
