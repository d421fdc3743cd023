"""Tests for URL rules and alias extraction. All URLs and pages are synthetic."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from gridframe.llm import jobs, urls
from gridframe.llm.urls import extract_aliases, apply_url_rules, resolve_url
from tests.llm.corpus import collect_by_id, make_df, with_conflicting_columns
from tests.tables import to_multiset, collect_multiset

RULES = "action string, host string, path string"
ALIASES = "url string, target string"


def plain_verdict(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    host_rules = [rule for rule in jobs.URL_RULES if f".{host}".endswith(f".{rule[1]}")]
    matching_rules = [
        (suffix + prefix, action)
        for action, suffix, prefix in host_rules
        if path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_url_verdicts_match_python_reference(spark, medium_dir):
    pages = collect_by_id(jobs.read_corpus(spark, medium_dir, "pages"), "page_id")
    actual = collect_multiset(
        jobs.url_verdicts(spark, medium_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == to_multiset(
        (page_id, *plain_verdict(page["url"])) for page_id, page in pages.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [urls.BROADCAST_RULE_BYTES, 0])
def test_handles_edge_case_urls_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "BROADCAST_RULE_BYTES", broadcast_bytes)
    edge_cases = [
        None,
        "",
        "a.net/x",
        "://net/",
        "http:///en/",
        "http://a.net",
        "http://a.net?x/",
        "http://anet/",
    ]
    edge_cases += [
        "HTTP://É.Example.NET/en/?a#b",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "x://a.net:80/",
    ]
    edge_cases += [
        "http://a.com/?u=http://b.net/",
        "http://a.org/fr/\nx",
        f"http://{'a.' * 20_000}net/",
    ] * 2
    pages = with_conflicting_columns(
        make_df(spark, "url string", zip(edge_cases)),
        "host rule vertex action verdict _decision",
    )
    rules = make_df(
        spark,
        RULES,
        [
            *jobs.URL_RULES * 2,
            ("block", None, "/"),
            ("hide", "com", "/"),
            (None, "com", "/"),
        ],
    )
    actual = apply_url_rules(pages, rules, make_df(spark, ALIASES, []))
    assert collect_multiset(actual, "host", "path", "rule", "verdict") == to_multiset(
        map(plain_verdict, edge_cases)
    )
    assert collect_multiset(actual, "_decision") == {("extra",): len(edge_cases)}


def test_empty_input_or_missing_html_returns_no_rows(spark):
    pages = make_df(
        spark, "url string, html string", [("http://a.net/", None), (None, "")]
    )
    assert extract_aliases(pages).isEmpty()
    assert apply_url_rules(
        pages.limit(0), make_df(spark, RULES, []), extract_aliases(pages.limit(0))
    ).isEmpty()


def test_block_rules_propagate_to_aliases_unless_an_allow_rule_applies(spark):
    rules = [
        ("block", "Bad.test", None),
        ("allow", "good.test", "/"),
        ("allow", "tie.test", "/"),
    ]
    redirect_chain = [
        (f"http://hop{n}.test/", f"https://HOP{n + 1}.test/#top") for n in range(300)
    ]
    aliases = [
        *redirect_chain,
        ("http://hop300.test/", "http://bad.test/never-crawled"),
        ("http://hop0.test/", None),
    ]
    aliases += [
        ("http://short.test/", "http://good.test/"),
        ("http://bad.test/copy", "http://good.test/"),
    ]
    aliases += [
        ("http://ping.test/", "http://pong.test/"),
        ("http://pong.test/", "http://ping.test/"),
    ] * 2
    expected = [
        ("http://hop0.test/", None, "bad.test", "block"),
        ("http://hop0.test/other", None, None, "allow"),
        ("http://short.test/", None, "good.test/", "allow"),
        ("http://good.test/", "good.test/", None, "allow"),
        ("http://bad.test/copy", "bad.test", None, "block"),
        ("http://ping.test/", None, None, "allow"),
        ("http://tie.test/", "tie.test/", None, "allow"),
    ]
    pages = make_df(spark, "url string", expected)
    rules = make_df(spark, RULES, [*rules, ("block", "tie.test", "/")])
    actual = apply_url_rules(pages, rules, make_df(spark, ALIASES, aliases))
    assert collect_multiset(
        actual, "url", "rule", "alias_rule", "verdict"
    ) == to_multiset(expected)
    assert apply_url_rules(
        pages.limit(0), rules.limit(0), make_df(spark, ALIASES, [])
    ).isEmpty()


def test_extracts_canonical_links_and_meta_redirects(spark):
    bodies = [
        '<LINK href="/one?a=1&amp;b=2" REL="canonical"><link rel=stylesheet href=/style>',
        "<meta content='0; URL=two' http-equiv=Refresh>",
        '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/fake>"</script>',
        "<p>" * 300_000 + "<link\nrel='canonical' href='//b.test/three'/>",
        None,
    ]
    actual = extract_aliases(
        make_df(
            spark,
            "url string, html string",
            (("http://a.test/x/y", body) for body in bodies),
        )
    )
    expected_targets = [
        "http://a.test/one?a=1&b=2",
        "http://a.test/x/two",
        "http://b.test/three",
    ]
    assert collect_multiset(actual, "target") == to_multiset(zip(expected_targets))


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.test", "http://a.test/", "https://a.test/b/c/d?q=1/2"]
    links = [
        "e",
        "./e/f",
        "../e",
        "../../../e",
        "/e",
        "//b.test/e",
        "?z",
        "http://c.test/",
    ]
    pairs = make_df(
        spark,
        "base string, link string",
        ((base, link) for base in bases for link in links),
    )
    for base, link, resolved in pairs.withColumn(
        "resolved", resolve_url(F.col("base"), F.col("link"))
    ).collect():
        assert resolved == urljoin(base, link)
