"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

See the README for the input tables. Queries that write output accept a ``folder`` argument, and a
streaming query restarted with the same ``folder`` resumes where it stopped. The default is a new
directory under ``spark.checkpoint.dir``, named after the query. Queries that can be expressed in
plain SQL are followed by a DuckDB reference implementation, which the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kith.queries import (
    communities,
    detection,
    graphs,
    loading,
    saved_levels,
    scoring,
    updates,
)

MODULES = (
    loading,
    graphs,
    scoring,
    detection,
    saved_levels,
    communities,
    updates,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
