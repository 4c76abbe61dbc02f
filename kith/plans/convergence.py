"""Convergence diagnostics for one level: per-cycle metrics and stop rule comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.graph import Graph
from kith.plans.local_moving import optimize_level
from kith.plans.stopping import AllOf, StopRule
from kith.runtime.session import create_small_dataframe

_STOP_RULE_COLUMNS = ["min_advance", "advance"]
_MAX_RULES = 10_000


def trace_cycles(graph: Graph, stop_rule: StopRule = StopRule()) -> DataFrame:
    """Run one level and return ``moved``, ``communities`` and ``q_full`` for each ``cycle``."""
    cycles = optimize_level(graph, stop_rule).cycles
    rows = [
        (n, c.moved, c.communities, float(c.q_full))
        for n, c in enumerate(cycles, start=1)
    ]
    schema = "cycle int, moved bigint, communities bigint, q_full double"
    return create_small_dataframe(graph.vertices.sparkSession, rows, schema)


def compare_stop_rules(graph: Graph, configs: DataFrame) -> DataFrame:
    """Return a level's final metrics for each ``config_id, min_advance, advance`` configuration.

    Null settings default to 1. A stop rule affects only when iteration ends, not which moves are
    made, so a single run that continues until every rule has stopped covers all configurations.
    """
    configs = configs.fillna(1, _STOP_RULE_COLUMNS)
    distinct_settings = (
        configs.select(*_STOP_RULE_COLUMNS).distinct().take(_MAX_RULES + 1)
    )
    if len(distinct_settings) > _MAX_RULES:
        raise ValueError(
            f"cannot compare more than {_MAX_RULES} different stop rules at once"
        )
    rules = [StopRule(*settings) for settings in distinct_settings]
    result = optimize_level(graph, AllOf(rules))

    rows = []
    for rule in rules:
        num_pairs = rule.last_pair(result.pair_moves)
        last_cycle = result.cycles[2 * num_pairs - 1]
        final_metrics = (
            2 * num_pairs,
            result.pair_moves[num_pairs - 1],
            last_cycle.communities,
            float(last_cycle.q_full),
        )
        rows.append((rule.min_advance, rule.advance, *final_metrics))
    schema = (
        "min_advance int, advance int, cycles int, modified bigint, communities bigint,"
        " q_full double"
    )
    rule_metrics = create_small_dataframe(configs.sparkSession, rows, schema)
    return configs.join(rule_metrics, _STOP_RULE_COLUMNS).drop(*_STOP_RULE_COLUMNS)
