"""Skew-tolerant many-to-one joins, used by nearly every operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key) without sending a hot key to a single task.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions of ``df``, but only if no upstream or downstream operator shares the
    join's partitioning, and graph plans nearly always group by their join key. Joining on a
    one-to-one transform of the key prevents that reuse, so a hub's partition is always split and
    a downstream aggregation always does a map-side combine before its shuffle.
    """
    key_columns = [on] if isinstance(on, str) else list(on)
    if len(key_columns) == 1 and isinstance(
        lookup_df.schema[key_columns[0]].dataType, LongType
    ):
        key_exprs = [F.bitwise_not(key_columns[0])]
    else:
        key_exprs = [F.xxhash64(*key_columns), *map(F.col, key_columns)]
    join_keys = {f"_key_{i}": expr for i, expr in enumerate(key_exprs)}
    value_columns = [name for name in lookup_df.columns if name not in key_columns]
    keyed_lookup = lookup_df.select(
        *[expr.alias(name) for name, expr in join_keys.items()], *value_columns
    )
    join_conditions = [expr == F.col(name) for name, expr in join_keys.items()]
    return df.join(keyed_lookup, join_conditions, how).drop(*join_keys)


def lookup_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the columns of both endpoints onto each edge as ``src_<name>`` and ``dst_<name>``."""
    value_columns = [name for name in vertices.columns if name != "vid"]
    for endpoint in ("src", "dst"):
        renamed = vertices.withColumnsRenamed(
            {"vid": endpoint, **{c: f"{endpoint}_{c}" for c in value_columns}}
        )
        edges = lookup(edges, renamed, endpoint, how)
    return edges
