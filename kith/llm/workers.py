"""Executor setup for operators that run Python: package distribution and Arrow batch size."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kith.runtime.shipping import ship_package

_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already configured.

    Each batch is copied several times off-heap, where no memory manager tracks it. With
    document-sized rows, Spark's default batch size uses hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_package(spark)
