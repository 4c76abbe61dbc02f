"""Classify URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree has a level for each path segment. Numbers and long ids are first normalized to wildcards,
as in ``/en/{n}.html``. At every node, branches that are rare, or whose bad-URL rate does not differ
significantly from that of their siblings, are merged into ``*`` along with their subtrees. A
template is blocked if its bad-URL rate, smoothed towards a prior, reaches the purity threshold.

URLs are pre-aggregated by host and shape (the normalized path) before any shuffle, and the tree is
stored in DataFrames, so there is no limit on the number of hosts or on URLs per host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.expressions import or_empty
from kith.llm.frames import unnest_columns, nest_columns
from kith.operators.joins import lookup
from kith.runtime.scratch import release_scratch, materialize, materialize_with_metrics

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LONG_ID = r"(?<![^/])[0-9a-fA-F-]{16,}+(?![^/.])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_NODE_KEYS = ["host", "template"]
_BRANCH_KEYS = [*_NODE_KEYS, "segment"]


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` the ``path`` prefix on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    def fits(self) -> Column:
        """Return a predicate matching this rule against the lowercase ``host`` and the ``path``."""
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host.lower()}")
        return host_matches & F.col("path").startswith(self.path)

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and applying a template tree.

    A branch is merged if it has fewer than ``min_urls`` URLs, or if it has at least ``min_labels``
    labels and its bad-URL rate is within ``max_z`` standard errors of its siblings'. Purity is the
    bad-URL rate smoothed with ``prior_labels`` pseudo-counts at a rate of ``prior_share``. The tree
    has at most ``depth`` levels; the last treats the remainder of a deeper path as one segment.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    prior_labels: float = 4.0
    prior_share: float = 0.25
    min_purity: float = 0.8
    depth: int = 8


@dataclass(frozen=True)
class TemplateTree:
    """The literal ``host, template, segment`` branches of each level, and the leaf statistics."""

    levels: tuple[DataFrame, ...]
    leaves: DataFrame
    settings: TemplateSettings


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (null if no match).

    The host follows the first ``://`` of ``url`` and is ASCII-lowercased; the path excludes any
    query or fragment. Both are empty for a null URL or one without ``://``. Ties in rule length
    are broken by input order.
    """
    host, path = (
        F.regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_match = F.when(F.lit(False), F.lit([""]))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        rule_match = rule_match.when(rule.fits(), F.lit([str(rule), rule.verdict]))
    with_rules = nest_columns(pages, host=lowercase_host, path=path).withColumn(
        "ruling", rule_match
    )
    with_rules = with_rules.selectExpr("*", "ruling[0] AS rule", "ruling[1] AS verdict")
    return unnest_columns(with_rules, "host", "path", "rule", "verdict")


def grow_template_tree(
    urls: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> TemplateTree:
    """Build the tree from all ``host, path, bad`` rows; ``bad`` is null for unlabelled URLs."""
    shapes, metrics = materialize_with_metrics(
        urls.groupBy(
            "host",
            _normalize_path_segments(settings).alias("shape"),
            F.lit("").alias("template"),
        ).agg(
            F.count("*").alias("urls"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        ),
        depth=F.max(F.size("shape")),
    )
    levels = []
    for level in range(metrics["depth"] or 0):
        levels.append(
            materialize(_find_literal_branches(_with_segment(shapes, level), settings))
        )
        previous_shapes = shapes
        shapes = materialize(_extend_templates(shapes, level, levels[-1]))
        release_scratch(previous_shapes)

    prior_count = settings.prior_labels
    purity = (F.col("bad") + prior_count * settings.prior_share) / (
        F.col("labelled") + prior_count
    )
    leaves = materialize(_totals(shapes, _NODE_KEYS).withColumn("purity", purity))
    release_scratch(shapes)
    return TemplateTree(tuple(levels), leaves, settings)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], tree: TemplateTree | None = None
) -> DataFrame:
    """Extend :func:`apply_url_rules` with ``template``, ``purity`` and a verdict for every row.

    Rows that match no rule are classified by ``tree``. If omitted, it is built from ``pages`` with
    the rule verdicts as labels. For an unknown host or template, purity defaults to the prior.
    Duplicate URLs are counted on every occurrence, and no rows are dropped.
    """
    with_rules = apply_url_rules(pages, rules)
    tree = tree or grow_template_tree(
        with_rules.selectExpr("host", "path", "verdict = 'block' AS bad")
    )
    nested = nest_columns(
        with_rules, host=F.col("host"), shape=_normalize_path_segments(tree.settings)
    )

    shapes = nested.select("host", "shape").distinct().withColumn("template", F.lit(""))
    for level, literals in enumerate(tree.levels):
        shapes = _extend_templates(shapes, level, literals)
    wildcard_suffix = F.repeat(F.lit("/*"), F.size("shape") - len(tree.levels))
    shapes = shapes.withColumn("template", F.concat("template", wildcard_suffix))
    shapes = lookup(
        shapes, tree.leaves.select(*_NODE_KEYS, "purity"), _NODE_KEYS, "left"
    )

    scored = lookup(
        nested, shapes.fillna({"purity": tree.settings.prior_share}), ["host", "shape"]
    )
    tree_verdict = F.when(
        F.col("purity") >= tree.settings.min_purity, "block"
    ).otherwise("allow")
    scored = scored.withColumn("verdict", F.coalesce("row.verdict", tree_verdict))
    return unnest_columns(scored, "verdict", "template", "purity")


def _normalize_path_segments(settings: TemplateSettings) -> Column:
    """Split ``path`` into segments, replacing long ids and numbers with wildcards."""
    without_ids = F.regexp_replace(or_empty("path"), _LONG_ID, "{id}")
    normalized = F.regexp_replace(without_ids, "[0-9]+", "{n}")
    return F.array_remove(
        F.split(F.btrim(normalized, F.lit("/")), "/+", settings.depth), ""
    )


def _totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _with_segment(shapes: DataFrame, level: int) -> DataFrame:
    return shapes.withColumn("segment", F.get("shape", level))


def _extend_templates(shapes: DataFrame, level: int, literals: DataFrame) -> DataFrame:
    """Append the segment at ``level`` to each template, or ``*`` if it is not a literal branch."""
    literals = literals.withColumn("literal", F.lit(True))
    joined = lookup(_with_segment(shapes, level), literals, _BRANCH_KEYS, "left")
    suffix = F.when(F.col("literal"), F.col("segment")).when(
        F.col("segment").isNotNull(), "*"
    )
    return joined.withColumn("template", F.concat_ws("/", "template", suffix)).select(
        *shapes.columns
    )


def _find_literal_branches(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the frequent branches, excluding those that test as similar to their siblings.

    Each branch is compared with its pooled siblings using a two-proportion z-test. Outliers would
    distort that comparison for the other branches, so the test is repeated against the majority
    group: the siblings on whichever side of the node's bad-URL rate has more branches.
    """
    branches = _totals(shapes.filter("segment IS NOT NULL"), _BRANCH_KEYS)
    node_rates = branches.groupBy(*_NODE_KEYS).agg(
        F.expr("try_divide(sum(bad), sum(labelled)) AS share")
    )
    flagged = lookup(branches, node_rates, _NODE_KEYS).withColumn(
        "worse", F.expr("bad > share * labelled")
    )
    side_agg = F.expr(
        "struct(count(*), sum(labelled) AS labelled, sum(bad) AS bad, worse) AS side"
    )
    side_stats = (
        flagged.filter("labelled > 0").groupBy(*_NODE_KEYS, "worse").agg(side_agg)
    )
    sibling_stats = side_stats.groupBy(*_NODE_KEYS).agg(
        F.max("side").alias("most"),
        F.expr(
            "struct(sum(side.labelled) AS labelled, sum(side.bad) AS bad) AS everyone"
        ),
    )

    def is_similar_to(group: Column, includes_branch: Column) -> Column:
        labelled = F.col("labelled").cast("double")
        bad = F.col("bad").cast("double")
        other_labelled = group.labelled - labelled * includes_branch.cast("int")
        other_bad = group.bad - bad * includes_branch.cast("int")
        pooled_rate = (bad + other_bad) / (labelled + other_labelled)
        std_error = F.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / other_labelled)
        )
        is_close = (
            F.abs(bad / labelled - other_bad / other_labelled)
            <= settings.max_z * std_error
        )
        enough_labels = (labelled >= settings.min_labels) & (
            other_labelled >= settings.min_labels
        )
        return F.when(enough_labels, is_close).otherwise(False)

    is_similar = is_similar_to(F.col("everyone"), F.lit(True))
    is_similar |= is_similar_to(F.col("most"), F.expr("worse = most.worse"))
    frequent = lookup(flagged, sibling_stats, _NODE_KEYS, "left").filter(
        F.col("urls") >= settings.min_urls
    )
    return frequent.filter(~is_similar).select(*_BRANCH_KEYS)
