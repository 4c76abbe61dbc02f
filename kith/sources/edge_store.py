"""A persistent edge table that is updated incrementally from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators.changes import (
    applicable,
    resolve_pairs,
    with_superseded,
    without_endpoint,
)
from kith.operators.edges import merge_parallel
from kith.sources.keyed_table import UpsertTable

_EDGE_SCHEMA = (
    "src bigint, dst bigint, w bigint, base_w bigint,"
    " live_since timestamp, last_changed_at timestamp"
)
_CHANGE_SCHEMA = "change_id bigint, src bigint, dst bigint, op string, w bigint, changed_at timestamp"


class EdgeStore:
    """Store the current edges alongside a compacted change log.

    The log retains each pair's latest drop and subsequent adds, one row per change. It is used to
    resolve late-arriving changes and deduplicate replayed ones, so the resulting edges are
    independent of batch order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._edges = UpsertTable(
            spark, f"{folder}/edges", _EDGE_SCHEMA, ["src", "dst"]
        )
        change_keys = ["src", "dst", "change_id"]
        self._standing = UpsertTable(
            spark, f"{folder}/standing", _CHANGE_SCHEMA, change_keys
        )
        self._quarantine = UpsertTable(
            spark, f"{folder}/quarantine", _CHANGE_SCHEMA, ["change_id"]
        )

    def load(self, edges: DataFrame) -> None:
        """Bootstrap a new store from the edge snapshot that precedes the change feed."""
        null_ts = F.lit(None).cast("timestamp")
        tracking_cols = {
            "base_w": F.col("w"),
            "live_since": null_ts,
            "last_changed_at": null_ts,
        }
        self._edges.upsert("load", merge_parallel(edges).withColumns(tracking_cols))

    def apply(self, batch_id: str, feed: DataFrame) -> None:
        """Insert, update and delete the edges affected by a batch. Safe to retry at any point."""
        self._quarantine.upsert(batch_id, without_endpoint(feed).distinct())
        changes = applicable(feed)
        affected_keys = changes.select("src", "dst")
        combined_changes = self._standing.rows_for(affected_keys).unionByName(changes)
        self._standing.upsert(
            batch_id, with_superseded(combined_changes), deleted="superseded"
        )
        base_weights = self._edges.rows_for(affected_keys).select(
            "src", "dst", "base_w"
        )
        resolved_edges = resolve_pairs(
            base_weights, self._standing.rows_for(affected_keys)
        )
        self._edges.upsert(batch_id, resolved_edges, deleted="w IS NULL")

    def edges(self) -> DataFrame:
        """Return the current ``src, dst, w`` with ``live_since`` and ``last_changed_at``."""
        return self._edges.read().drop("base_w")

    def quarantined(self) -> DataFrame:
        """Return the changes quarantined for a missing endpoint."""
        return self._quarantine.read()
