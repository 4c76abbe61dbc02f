"""Checkpoint the levels of a run as Parquet tables so that an interrupted run can resume.

Each attempt at a level writes to its own folder, ``level=<n>/attempt=<id>``: first the ``edges``
and ``vertices`` tables, then a manifest. An attempt is committed only when all three exist, so a
partially written level is superseded by a new attempt and nothing has to be deleted.

Large levels also save ``collapsed``, the inter-community edges. A run that resumes without this
table recomputes it, which takes two joins over all edges.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kith.runtime import files

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class LevelStats:
    """Statistics for a completed level. ``modified`` counts the moves in its last two cycles."""

    graph_weight: int
    vertices: int
    edges: int
    communities: int
    cycles: int
    modified: int
    q: Fraction
    q_full: Fraction

    def __str__(self) -> str:
        return (
            f"{self.vertices} vertices and {self.edges} edges gave {self.communities} communities"
            f" in {self.cycles} cycles, modularity {float(self.q_full):.4f}"
        )


@dataclass(frozen=True)
class Level:
    """A level's input graph and its vertex records after the final cycle.

    ``restored`` is true if the level was loaded from an earlier run. ``collapsed`` holds the next
    level's edges if they were computed as a by-product. If the run has no output folder, they are
    stored in scratch space.
    """

    number: int
    vertices: DataFrame
    edges: DataFrame
    stats: LevelStats
    restored: bool = False
    collapsed: DataFrame | None = None


class LevelStore:
    """Storage for the level checkpoints of a single run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def is_empty(self) -> bool:
        """Return True if no run has written to this store yet."""
        return not files.glob_paths(self._spark, self._folder, "level=*")

    def new_attempt(self, level_num: int) -> str:
        """Return a unique output path for a new attempt at a level."""
        return f"{self._folder}/level={level_num}/attempt={uuid.uuid4().hex}"

    def commit(
        self, attempt_path: str, stats: LevelStats, run_metadata: dict[str, Any]
    ) -> None:
        """Mark an attempt as complete. ``run_metadata`` describes its input and settings."""
        manifest = json.dumps(
            {"run": run_metadata, "stats": asdict(stats)}, default=str, indent=2
        )
        files.write_text(self._spark, f"{attempt_path}/{_MANIFEST}", manifest)

    def load(self, level_num: int) -> tuple[Level, dict[str, Any]] | None:
        """Return a level and its run metadata, or None if it has no committed attempt."""
        pattern = f"level={level_num}/attempt=*/{_MANIFEST}"
        for path in files.glob_paths(self._spark, self._folder, pattern):
            table_paths = [
                path.removesuffix(_MANIFEST) + name for name in ("vertices", "edges")
            ]
            if not all(
                files.exists(self._spark, f"{table}/_SUCCESS") for table in table_paths
            ):
                continue
            try:
                manifest = json.loads(files.read_text(self._spark, path))
            except json.JSONDecodeError:
                continue
            raw_stats = manifest["stats"]
            stats = LevelStats(
                **raw_stats | {n: Fraction(raw_stats[n]) for n in ("q", "q_full")}
            )
            vertices, edges = map(self._spark.read.parquet, table_paths)
            collapsed = self._if_complete(path.removesuffix(_MANIFEST) + "collapsed")
            level = Level(
                level_num, vertices, edges, stats, restored=True, collapsed=collapsed
            )
            return level, manifest["run"]
        return None

    def _if_complete(self, table_path: str) -> DataFrame | None:
        is_complete = files.exists(self._spark, f"{table_path}/_SUCCESS")
        return self._spark.read.parquet(table_path) if is_complete else None

    def levels(self) -> list[Level]:
        """Return the committed levels, starting at 0 and stopping at the first missing one."""
        levels: list[Level] = []
        while checkpoint := self.load(len(levels)):
            levels.append(checkpoint[0])
        return levels
