"""Intermediate results on shared storage, to keep iterative plans short and survive executor loss.

Everything is written under ``spark.checkpoint.dir``. Only paths created by this module in the
current process are ever deleted: by :func:`release_scratch`, at the end of a :func:`scratch_scope`,
or at process exit.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kith.runtime import files

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_frames: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_scope", default=None
)
_scratch_roots: dict[str, str] = {}
_cleanup_executor = ThreadPoolExecutor(max_workers=1, thread_name_prefix="kith-scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="kith-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage to use as a default output directory.

    It lasts as long as the checkpoint directory: until process exit if a local session has none set.
    """
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Return a unique directory path on shared storage that is deleted at process exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_roots:
        _scratch_roots[shared_folder] = _register_scratch_path(spark, shared_folder)
    return f"{_scratch_roots[shared_folder]}/{uuid.uuid4().hex}"


def _register_scratch_path(spark: SparkSession, shared_folder: str) -> str:
    root = f"{shared_folder}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, root)
    file_system.mkdirs(hadoop_path)

    @atexit.register
    def delete_scratch_root() -> None:
        with suppress(Py4JError, OSError):
            file_system.delete(hadoop_path, True)

    return root


def materialize(
    frame: DataFrame, path: str | None = None, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet with the given writer ``options`` and read it back.

    Writes to ``path``, which must not exist, or to scratch storage by default. Reading it back
    truncates the lineage and gives Spark accurate size statistics for choosing join strategies.
    """
    spark = frame.sparkSession
    output_path = path or temporary_folder(spark)
    writer = frame.write.options(**options or {})
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        output_path
    )
    materialized = spark.read.schema(frame.schema).parquet(output_path)
    return materialized if path else _remember(materialized, output_path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which starts faster than a Parquet write."""
    get_shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    return _remember(
        checkpointed, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )


def checkpoint_partitions(spark: SparkSession, rdd: RDD) -> Callable[[], None]:
    """Checkpoint an RDD that no job has read yet; return a callback that deletes the checkpoint."""
    get_shared_folder(spark)
    rdd.checkpoint()
    rdd.count()
    file_system, hadoop_path = files.resolve_hadoop_path(spark, rdd.getCheckpointFile())

    def delete_checkpoint() -> None:
        _cleanup_executor.submit(file_system.delete, hadoop_path, True)

    return delete_checkpoint


def _remember(frame: DataFrame, path: str) -> DataFrame:
    _scratch_paths[frame] = path
    if (scope := _scoped_frames.get()) is not None:
        scope.append(frame)
    return frame


def release_scratch(*frames: DataFrame) -> None:
    """Delete the scratch files backing the given DataFrames. Untracked DataFrames are ignored.

    Deletion is asynchronous because it can be slow, especially on an object store.
    """
    for frame in frames:
        if path := _scratch_paths.pop(frame, None):
            file_system, hadoop_path = files.resolve_hadoop_path(
                frame.sparkSession, path
            )
            _cleanup_executor.submit(file_system.delete, hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all scratch tables created in a ``with`` block on exit, even after an error.

    A process that runs multiple jobs should run each one, and write its result, in its own scope.
    """
    frames: list[DataFrame] = []
    token = _scoped_frames.set(frames)
    try:
        yield
    finally:
        _scoped_frames.reset(token)
        release_scratch(*frames)


def materialize_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result in scratch storage and release its intermediate scratch tables."""
    with scratch_scope():
        result = job()
        path = temporary_folder(result.sparkSession)
        materialized = materialize(result, path)
    return _remember(materialized, path)


def observe_metrics(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes aggregate metrics during the DataFrame's first action."""
    observation = Observation()
    metrics = [metric.alias(name) for name, metric in totals.items()]
    return frame.observe(observation, *metrics), observation


def materialize_with_metrics(
    frame: DataFrame, path: str | None = None, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute aggregate metrics in the same pass.

    Metrics are collected in the write stage, where Spark counts each task once despite retries.
    """
    observed, observation = observe_metrics(frame, **totals)
    return materialize(observed, path), observation.get
