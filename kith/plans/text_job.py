"""End-to-end job that reads a text edge list and writes levels and reports as text."""

from __future__ import annotations

import time
import uuid
from dataclasses import astuple, dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from kith.plans.detection import DetectionSettings, Hierarchy, detect_levels
from kith.plans.stopping import StopRule
from kith.runtime import files
from kith.runtime.session import create_small_dataframe
from kith.sources import level_text
from kith.sources.edge_lists import EdgeListFormat, loaded_edges, read_lines
from kith.sources.level_store import Level

# Suited to graphs with millions of vertices. Much smaller graphs stop early, after a single level.
TEXT_STOP_RULE = StopRule(min_advance=2000, advance=1)

# File name and template for the run summary report.
_SUMMARY_FILE = "time.density.communities"
_SUMMARY_TEXT = "Execution time: {} minutes\nCommunities: {}\nVertices: {}\nEdges: {}\nDensity: {}\n"


@dataclass(frozen=True)
class RunSummary:
    """Run duration and graph statistics for the final level."""

    minutes: float
    communities: int
    vertices: int
    edges: int
    density: float | None

    @classmethod
    def of(cls, level: Level, minutes: float) -> RunSummary:
        """Build a summary from the final ``level``. Density is None for fewer than two vertices."""
        num_vertices = level.stats.vertices
        num_edges = level.stats.edges
        density = (
            2 * num_edges / (num_vertices * (num_vertices - 1))
            if num_vertices > 1
            else None
        )
        return cls(minutes, level.stats.communities, num_vertices, num_edges, density)

    def text(self) -> str:
        """Format the summary as a text report."""
        return _SUMMARY_TEXT.format(*astuple(self))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the summary as a single-row DataFrame."""
        schema = "minutes double, communities bigint, vertices bigint, edges bigint, density double"
        return create_small_dataframe(spark, [astuple(self)], schema)


@dataclass(frozen=True)
class TextRun:
    """Result of :func:`detect_from_text`."""

    hierarchy: Hierarchy
    summary: RunSummary


def detect_from_text(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    delimiter: str = "\t",
    min_progress: int = TEXT_STOP_RULE.min_advance,
    max_stalls: int = TEXT_STOP_RULE.advance,
    *,
    strict: bool = False,
    fmt: EdgeListFormat = EdgeListFormat(),
    settings: DetectionSettings = DetectionSettings(),
) -> TextRun:
    """Detect communities in a text edge list and write every level to ``output_dir``.

    Each level writes ``vertices.<level>``, ``edges.<level>``, ``compact.modularity.<level>`` and
    ``weight.cycles.modified.<level>`` on completion; the job fails if any of them already exist.
    The summary overwrites ``time.density.communities``. Malformed lines are written to a table
    under ``quarantine``, or fail the job if ``strict`` is set.

    ``fmt`` and ``settings`` hold the less common options. ``delimiter`` overrides ``fmt.divider``;
    ``min_progress`` and ``max_stalls`` override the ``min_advance`` and ``advance`` fields of
    ``settings.stop``.
    """
    start_time = time.monotonic()
    level_text.require_no_levels(spark, output_dir)
    lines = read_lines(spark, input_path, fmt.line_break)
    quarantine_path = f"{output_dir}/quarantine/run={uuid.uuid4().hex}"
    stop_rule = replace(settings.stop, min_advance=min_progress, advance=max_stalls)
    with loaded_edges(
        lines, quarantine_path, replace(fmt, divider=delimiter), strict
    ) as edges:
        level_iter = detect_levels(edges, settings=replace(settings, stop=stop_rule))
        first_level = next(level_iter)

    levels: list[Level] = []
    for level in chain([first_level], level_iter):
        levels.append(level)
        level_text.write_vertex_lines(level.vertices, output_dir, level.number)
        level_text.write_edge_lines(level.edges, output_dir, level.number)
        level_text.write_reports(levels, output_dir)

    summary = RunSummary.of(levels[-1], (time.monotonic() - start_time) / 60)
    files.write_text(
        spark, f"{output_dir}/{_SUMMARY_FILE}", summary.text(), replace=True
    )
    return TextRun(Hierarchy(levels), summary)
