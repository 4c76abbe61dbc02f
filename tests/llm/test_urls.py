"""Tests for URL rules against their SQL definition, and for template trees on synthetic sites."""

import pytest

from kith.llm import queries
from kith.llm.urls import (
    TemplateSettings,
    UrlRule,
    apply_url_rules,
    filter_urls,
    grow_template_tree,
)
from kith.runtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import add_conflicting_columns


def make_urls_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def test_rules_match_reference_sql(spark, larger_social_dir):
    verdicts_df = queries.url_verdicts(spark, larger_social_dir)
    assert {verdict for (verdict,) in collect_rows(verdicts_df.select("verdict"))} == {
        "allow",
        "block",
    }
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, queries.URL_RULES_SQL, larger_social_dir)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 5000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        (
            "http://Ä.EXAMPLE.com/en/A#b?c",
            "Ä.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://net/fr/\nhttp://com/", "net", "/fr/\nhttp://com/", "net/fr/", "block"),
        (f"http://a.org{deep_path}", "a.org", deep_path, None, "allow"),
        (f"http://a.org{deep_path}", "a.org", deep_path, None, "allow"),
    ]
    urls_df = add_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]),
        "host",
        "verdict",
        "shape",
        "bad",
    )
    verdicts_df = filter_urls(urls_df, queries.SITE_RULES)
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "shape"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_urls_df(spark, []), queries.SITE_RULES).count() == 0


def test_tree_merges_similar_branches_and_blocks_high_purity_templates(spark):
    labelled_paths = [
        (f"/{topic}/{n}.html", n % 10 == 0)
        for topic in ("art", "law", "sea")
        for n in range(40)
    ]
    labelled_paths += [
        (f"/tag/{chr(97 + n % 26)}{chr(97 + n // 26)}", n > 0) for n in range(60)
    ]
    labelled_paths += [(f"/new/{n}", True if n < 2 else None) for n in range(30)]
    rows = [("a.org", *row) for row in labelled_paths] + [
        ("b.org", f"/tag/{n}", False) for n in range(9)
    ]
    tree = grow_template_tree(
        create_small_dataframe(spark, rows, "host string, path string, bad boolean")
    )

    expected = [
        ("http://a.org/law/777.html", "/*/{n}.html", 13 / 124, "allow"),
        ("http://a.org/unseen/1.html", "/*/{n}.html", 13 / 124, "allow"),
        ("http://a.org/tag/unseen", "/tag/*", 60 / 64, "block"),
        ("http://a.org/tag/wanted", "/tag/*", 60 / 64, "allow"),
        ("http://a.org/new/5", "/new/{n}", 3 / 6, "allow"),
        ("http://a.org/tag/a/b", "/tag/*/*", 0.25, "allow"),
        ("http://b.org/tag/77", "/tag/{n}", 1 / 13, "allow"),
        ("http://c.org/tag/unseen", "/*/*", 0.25, "allow"),
    ]
    rules = [UrlRule("allow", "a.org", "/tag/wanted")]
    verdicts_df = filter_urls(
        make_urls_df(spark, [row[0] for row in expected]), rules, tree
    )
    assert_rows(verdicts_df.select("url", "template", "purity", "verdict"), expected)


def test_rule_verdicts_propagate_to_urls_with_same_template(spark):
    urls = [f"http://a.org/ads/{n}/view" for n in range(100, 140)] + [
        "http://a.org/about"
    ] * 9
    rules = [UrlRule("block", "a.org", "/ads/10"), UrlRule("block", "a.org", "/ads/11")]
    verdicts_df = filter_urls(make_urls_df(spark, urls), rules)
    assert_rows(
        verdicts_df.groupBy("template", "verdict").count(),
        [("/ads/{n}/view", "block", 40), ("/about", "allow", 9)],
    )


def test_tree_matches_remaining_path_at_max_depth(spark):
    urls = [f"http://a.org/p/q/{leaf}" for leaf in ("spam", "fine") for _ in range(20)]
    labelled_df = apply_url_rules(make_urls_df(spark, urls), []).selectExpr(
        "*", "url LIKE '%spam' AS bad"
    )
    tree = grow_template_tree(labelled_df, TemplateSettings(depth=1))
    verdicts_df = (
        filter_urls(make_urls_df(spark, urls), [], tree)
        .select("template", "verdict")
        .distinct()
    )
    assert_rows(verdicts_df, [("/p/q/spam", "block"), ("/p/q/fine", "allow")])


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "a.org")
