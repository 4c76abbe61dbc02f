"""Multi-level Louvain modularity optimisation (Blondel et al., 2008).

Each level moves vertices between communities. As long as modularity improves enough, the
communities are collapsed into the vertices of the next level.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.errors import ResumeError
from kith.functions.measures import WIDE_PRODUCT
from kith.operators.compaction import collapse_edges, collapse_vertices
from kith.operators.edges import merge_parallel, with_default_weight
from kith.operators.graph import Graph
from kith.operators.hierarchy import label_paths, union_levels
from kith.plans.local_moving import optimize_level
from kith.plans.stopping import StopRule
from kith.runtime.scratch import release_scratch, materialize
from kith.runtime.session import create_small_dataframe
from kith.runtime.settings import limit_task_size
from kith.sources.level_store import Level, LevelStats, LevelStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectionSettings:
    """Stopping criteria and tuning options for community detection.

    Another level is run if the current one took at least ``min_pairs`` pairs of cycles and raised
    ``q`` by more than ``min_gain``. With ``zero_totals_after_collapse``, the first cycle of each
    level after level 0 ignores community totals, which merges more aggressively. ``partitions``
    overrides the arc partition count derived from each level's size; it never affects the result.
    """

    stop: StopRule = StopRule()
    min_pairs: int = 3
    min_gain: float = 0.001
    zero_totals_after_collapse: bool = False
    partitions: int | None = None

    def goes_on(self, stats: LevelStats, previous_q: Fraction) -> bool:
        """Return whether another level should run after a level with these statistics."""
        gain = stats.q - previous_q
        return stats.cycles >= 2 * self.min_pairs and gain > Fraction(
            str(self.min_gain)
        )


@dataclass(frozen=True)
class Hierarchy:
    """All levels of a run, from the input graph to the coarsest."""

    levels: Sequence[Level]

    @property
    def last(self) -> Level:
        """The final level, even if its modularity decreased."""
        return self.levels[-1]

    @property
    def best(self) -> Level:
        """The level with the highest unclamped modularity; ties go to the lowest level."""
        return max(self.levels, key=lambda level: level.stats.q_full)

    def vertices(self) -> DataFrame:
        """Return the union of the vertex records of all levels."""
        return union_levels([level.vertices for level in self.levels])

    def edges(self) -> DataFrame:
        """Return the union of the edges of all levels."""
        return union_levels([level.edges for level in self.levels])

    def stats(self) -> DataFrame:
        """Return one row of statistics per level."""
        rows = [
            (
                n,
                s.graph_weight,
                s.cycles,
                s.modified,
                s.vertices,
                s.edges,
                s.communities,
            )
            + (float(s.q), float(s.q_full))
            for n, s in enumerate(level.stats for level in self.levels)
        ]
        schema = (
            "level int, graph_weight bigint, cycles int, modified bigint, vertices bigint,"
            " edges bigint, communities bigint, q double, q_full double"
        )
        return create_small_dataframe(self.last.vertices.sparkSession, rows, schema)

    def labels(self, level: Level) -> DataFrame:
        """Return each input ``vid`` with its ``community`` at the given level."""
        paths = label_paths([lvl.vertices for lvl in self.levels[: level.number + 1]])
        return paths.select("vid", F.element_at("path", -1).alias("community"))

    def memberships(self) -> DataFrame:
        """Return each input vertex's label ``path`` and its labels at the last and best levels."""
        path, best_level = F.col("path"), self.best.number
        return label_paths([level.vertices for level in self.levels]).withColumns(
            {
                "community": path[self.last.number],
                "best_level": F.lit(best_level),
                "best_community": path[best_level],
            }
        )


def build_merged_graph(
    edges: DataFrame, labels: DataFrame | None = None, path: str | None = None
) -> Graph:
    """Build the level 0 graph, materializing its merged edges to ``path`` or to scratch space."""
    edge_count = edges.count()
    with limit_task_size(edges.sparkSession, edge_count):
        merged = materialize(merge_parallel(_cast_edges(edges)).drop("row_count"), path)
    return Graph.from_edges(merged, labels, edge_count)


def _cast_edges(edges: DataFrame) -> DataFrame:
    return with_default_weight(edges).select(
        *[F.col(name).cast("bigint") for name in ("src", "dst", "w")]
    )


def detect_communities(
    edges: DataFrame,
    folder: str | None = None,
    settings: DetectionSettings = DetectionSettings(),
    *,
    labels: DataFrame | None = None,
    resume: bool = False,
    start: Graph | None = None,
) -> Hierarchy:
    """Run all levels on an edge table ``src, dst[, w]``. See :func:`detect_levels`."""
    levels = detect_levels(
        edges, folder, settings, labels=labels, resume=resume, start=start
    )
    return Hierarchy(list(levels))


def detect_levels(
    edges: DataFrame,
    folder: str | None = None,
    settings: DetectionSettings = DetectionSettings(),
    *,
    labels: DataFrame | None = None,
    resume: bool = False,
    start: Graph | None = None,
) -> Iterator[Level]:
    """Yield each level once it is fully written to ``folder`` (scratch space by default).

    Level 0 is initialised from ``labels`` if given. A folder that already contains levels raises
    :class:`FileExistsError` unless ``resume`` is set. When resuming, completed levels are loaded
    instead of recomputed, and must come from the same input and settings.

    Callers that already have the result of :func:`build_merged_graph` for this input can pass it
    as ``start`` for reuse.
    """
    edges = _cast_edges(edges)
    compute = partial(_compute_level, edges, labels, start, settings)
    if folder:
        store = LevelStore(edges.sparkSession, folder)
        if not (resume or store.is_empty()):
            raise FileExistsError(
                f"{folder} already holds levels; resume it or choose another"
            )
        compute = partial(
            _load_or_compute_level,
            store,
            _describe_run(edges, labels, settings),
            compute,
        )

    level, previous_q = None, Fraction(-1)
    while True:
        level = compute(level)
        log.info("level %d: %s", level.number, level.stats)
        yield level
        if not settings.goes_on(level.stats, previous_q):
            if level.collapsed is not None:
                release_scratch(level.collapsed)
            return
        previous_q = level.stats.q


def _compute_level(
    edges: DataFrame,
    labels: DataFrame | None,
    start: Graph | None,
    settings: DetectionSettings,
    below: Level | None,
    folder: str | None = None,
) -> Level:
    """Compute the level after ``below`` (level 0 if None), writing its tables to ``folder``."""
    edges_path, vertices_path = (
        folder and f"{folder}/{name}" for name in ("edges", "vertices")
    )
    if below:
        community_edges = _build_next_level_edges(below, edges_path)
        vertices = collapse_vertices(
            below.vertices, community_edges, community_edges.count()
        )
        graph = Graph.from_tables(community_edges, vertices)
    elif start and not folder:
        graph = start
    else:
        graph = build_merged_graph(edges, labels, edges_path)

    outcome = optimize_level(
        graph,
        settings.stop,
        path=vertices_path,
        partitions=settings.partitions,
        zero_first_totals=settings.zero_totals_after_collapse and below is not None,
        folded=below is not None,
        collapse=True,
        collapsed_path=folder and f"{folder}/collapsed",
    )
    if graph is not start:
        release_scratch(graph.vertices)
    stats = LevelStats(
        graph_weight=graph.weight,
        vertices=graph.vertex_count,
        edges=graph.arc_count // 2,
        communities=outcome.cycles[-1].communities,
        cycles=len(outcome.cycles),
        modified=outcome.pair_moves[-1],
        q=outcome.q,
        q_full=outcome.cycles[-1].q_full,
    )
    level_number = _next_level_number(below)
    return Level(
        level_number, outcome.vertices, graph.edges, stats, collapsed=outcome.collapsed
    )


def _build_next_level_edges(below: Level, path: str | None) -> DataFrame:
    """Return a level's inter-community edges, materialized to ``path`` or to scratch space."""
    if below.collapsed is None:
        return materialize(collapse_edges(below.edges, below.vertices), path)
    if not path:
        return below.collapsed
    saved_edges = materialize(below.collapsed, path)
    release_scratch(below.collapsed)
    return saved_edges


def _next_level_number(below: Level | None) -> int:
    return below.number + 1 if below else 0


def _load_or_compute_level(
    store: LevelStore,
    run: dict[str, Any],
    compute: Callable[[Level | None, str], Level],
    below: Level | None,
) -> Level:
    """Load the level after ``below`` from the store, or compute and commit it if it is missing."""
    level_number = _next_level_number(below)
    if saved := store.load(level_number):
        level, saved_run = saved
        if saved_run != run:
            raise ResumeError(
                f"the saved levels are those of {saved_run}, not of {run}"
            )
        return level
    attempt_path = store.new_attempt(level_number)
    level = compute(below, attempt_path)
    store.commit(attempt_path, level.stats, run)
    return level


def _describe_run(
    edges: DataFrame, labels: DataFrame | None, settings: DetectionSettings
) -> dict[str, Any]:
    """Return the run's fingerprint: input checksums and the settings that affect the result."""
    tables = {"edges": edges} if labels is None else {"edges": edges, "labels": labels}
    checksums = {
        name: str(
            table.agg(F.sum(F.xxhash64(*table.columns).cast(WIDE_PRODUCT))).first()[0]
        )
        for name, table in tables.items()
    }
    return checksums | {
        key: value for key, value in asdict(settings).items() if key != "partitions"
    }
