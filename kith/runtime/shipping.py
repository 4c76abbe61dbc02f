"""Distribution of this package to executors, for jobs that use Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from kith.runtime import files
from kith.runtime.scratch import temporary_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and make it importable on all executors, including those added later.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{temporary_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _shipped_contexts.add(spark.sparkContext)
