"""Storage for the published community assignment of each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.sources.keyed_table import UpsertTable


class MembershipStore:
    """A persistent ``vid, community`` table that only writes new or changed labels."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, "vid bigint, community bigint", ["vid"]
        )

    def publish(self, batch: str, labels: DataFrame) -> DataFrame:
        """Upsert community labels and return a per-vertex change report.

        The report has ``community``, ``previous_community`` and an ``action``: ``inserted``,
        ``updated``, ``unchanged``, or ``kept`` for a stored vertex that is absent from ``labels``.
        """
        target = self.read().selectExpr(
            "vid", "community AS previous_community", "true AS stored"
        )
        updates = labels.selectExpr("vid", "community", "true AS given")
        new_label = F.col("community")
        previous_label = F.col("previous_community")
        action = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("given").isNull(), "kept")
            .when(new_label.eqNullSafe(previous_label), "unchanged")
            .otherwise("updated")
        )
        report = target.join(updates, "vid", "full").select(
            "vid",
            F.when(F.col("given"), new_label)
            .otherwise(previous_label)
            .alias("community"),
            previous_label,
            action.alias("action"),
        )
        self._table.upsert(batch, report.filter("action IN ('inserted', 'updated')"))
        return report

    def read(self) -> DataFrame:
        """Return the current labels."""
        return self._table.read()
