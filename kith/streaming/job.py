"""Base class for streaming jobs: output folder, checkpointing and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kith.runtime.scratch import release_scratch, materialize


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``.

    After a failure, Spark replays the unfinished micro-batch with the same batch ID. Tables skip
    batches they have already applied, so a restart on the same folder never loses or duplicates
    rows.

    Late data is never dropped. Jobs that deduplicate therefore keep every change ID in state,
    unless ``redelivered_within`` is set (see :func:`kith.operators.changes.additions`).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. New or updated output rows form each micro-batch."""
        return stream

    @abstractmethod
    def store(self, batch: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``1 minute``); if omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so that stateful operators run exactly once and Spark knows the batch size.
        materialized_df = materialize(batch_df)
        try:
            self.store(f"batch-{batch_id}", materialized_df)
        finally:
            release_scratch(materialized_df)
