"""Tests for URL rule matching and link-based propagation of trust and distrust to unmatched hosts.

All hosts are synthetic.
"""

import random
from collections import Counter

import numpy as np
import pytest

from kerbstone.llm import queries
from kerbstone.llm.host_trust import propagate_trust
from kerbstone.llm.recipe import URL_POLICY
from kerbstone.llm.tables import PAGE_SCHEMA, read_pages
from kerbstone.llm.url_filter import (
    Rule,
    UrlPolicy,
    extract_host_links,
    classify_urls,
    filter_allowed_pages,
)
from tests.llm.corpus import by_id, table
from tests.support.compare import row_multiset

URL_RULE_CASES = [
    (
        "http://A.Example.COM/en/x?q=/y",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://www.example.com/en/#a",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "s://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
    ("http://b.net/es", "b.net", "/es", None, "allow"),
    ("http://c.com?x=/", "c.com", "", None, "allow"),
    ("http://É.com:80/", "É.com:80", "/", None, "allow"),
    ("http://big-casino.test/", "big-casino.test", "/", None, "block"),
    ("http://roads.test/", "roads.test", "/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_with_links(spark, links):
    pages = [
        (
            page_id,
            f"https://{host}/",
            "".join(f'<a href="https://{t}/x">.</a>' for t in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    return table(spark, pages, PAGE_SCHEMA)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages_df = table(
        spark,
        [(n, case[0], None) for n, case in enumerate(URL_RULE_CASES)],
        PAGE_SCHEMA,
    )
    actual = row_multiset(
        classify_urls(pages_df, URL_POLICY),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == Counter((n, *case[1:]) for n, case in enumerate(URL_RULE_CASES))


def test_extracts_links_from_anchor_tags_only(spark):
    html = (
        "<A class=x HREF='HTTP://One.test/a'> <a href=//two.test?b> <a href='/local'>"
        '<a href="https://self.test/"> <!-- <a href="https://comment.test"> -->'
        '<script>"<a href=https://script.test>"</script> <img src="https://image.test">'
        f'<a data-href="https://data.test"> {"<a " * 100_000}> <a href="https://last.test">'
    )
    pages_df = table(
        spark, [(1, "https://self.test/", html), (2, None, html)], PAGE_SCHEMA
    )
    links_df = extract_host_links(pages_df)
    assert row_multiset(links_df) == Counter(
        ("self.test", f"{name}.test") for name in ("one", "two", "last")
    )


def test_extracts_link_after_anchor_with_long_whitespace_run(spark):
    html = f'<a href={" " * 1_000_000}x> <a href = " //next.test">'
    pages_df = table(spark, [(1, "https://self.test/", html)], PAGE_SCHEMA)
    assert row_multiset(extract_host_links(pages_df)) == {("self.test", "next.test"): 1}


def test_trust_scores_match_matrix_iteration(spark, as_if_large):
    rng = random.Random(0)
    links = {tuple(rng.sample(range(40), 2)) for _ in range(70)} | {
        (n, 0) for n in range(1, 25)
    }
    adjacency = np.zeros((40, 40))
    adjacency[tuple(zip(*links))] = 1
    seeds = [(1, True), (2, True), (0, False)]
    scores_df = propagate_trust(
        table(spark, list(links), "source bigint, target bigint"),
        table(spark, seeds, "host bigint, is_trust boolean"),
        iterations=5,
    )
    for column, edges, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        seed_scores = expected = np.isin(range(40), seed_hosts).astype(float)
        for _ in range(5):
            expected = (
                seed_scores
                + 0.85 * (expected / np.maximum(edges.sum(axis=1), 1)) @ edges
            )
        actual = dict(scores_df.select("host", column).collect())
        assert [actual.get(host, 0) for host in range(40)] == pytest.approx(expected)


def test_blocks_link_farm_but_not_victim_or_trusted_host(spark):
    pages_df = make_pages_with_links(
        spark,
        {
            "casino.test": ["victim.test"],
            "farm.test": ["casino.test"],
            "feeder.test": ["farm.test"],
            "portal.com": ["news.test"],
            "news.test": ["casino.test"],
            "victim.test": [],
            "island.test": [],
        },
    )
    blocked = by_id(
        classify_urls(pages_df, URL_POLICY).filter("verdict = 'block'"), "host"
    )
    assert blocked.keys() == {"casino.test", "farm.test", "feeder.test"}


def test_blocks_on_rule_tie_and_preserves_edge_case_page_columns(spark, as_if_large):
    pages = [(None, "http://a.org/", None)] * 12 + [
        (1, "http://a.net/", ""),
        (1, None, None),
    ]
    extra_columns = [f"7 AS {name}" for name in ("host", "page", "verdict", "trust")]
    pages = table(spark, pages, PAGE_SCHEMA).selectExpr("*", *extra_columns)
    policy = UrlPolicy([Rule("allow", "net"), Rule("block", "net")], blocked_words=())
    assert row_multiset(filter_allowed_pages(pages, policy)) == row_multiset(
        pages.filter("html IS NULL")
    )
    assert classify_urls(pages.limit(0), policy).isEmpty()


def test_query_classifies_each_page_once(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert row_multiset(result_df, "page_id") == row_multiset(
        read_pages(spark, sample_dir), "page_id"
    )
    assert set(row_multiset(result_df, "verdict")) == {("allow",), ("block",)}
