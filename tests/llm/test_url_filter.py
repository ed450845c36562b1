"""Tests for the wildcard automaton against regexes, and URL rules on hand-written cases. All URLs are fictitious."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_dataframe, records, run_named_sql
from tracklore.llm import wildcards
from tracklore.llm.queries import SITE_RULES, url_filter
from tracklore.llm.tables import PAGES
from tracklore.llm.texts import Texts
from tracklore.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobRule,
    SiteRule,
    UrlPolicy,
    drop_blocked_pages,
    classify_urls,
)
from tracklore.llm.wildcards import NO_MATCH, WildcardAutomaton, escape_pattern

STARS = {"": "", "*": "[^/]*", "**": ".*"}
SINGLES = {
    "a": "a",
    "b": "b",
    "/": "/",
    "é": "é",
    "?": "[^/]",
    "[ab]": "[ab]",
    "[!a-b]": "[^a-b/]",
    r"\*": r"\*",
}
GLOBS = st.tuples(
    st.lists(
        st.tuples(st.sampled_from(list(STARS)), st.sampled_from(list(SINGLES))),
        max_size=5,
    ),
    st.sampled_from(list(STARS)),
).map(lambda parts: [*sum(parts[0], ()), parts[1]])


def pages(spark, urls):
    return make_dataframe(
        spark,
        PAGES,
        ({"page_id": page_id, "url": url} for page_id, url in enumerate(urls)),
    )


def collect_filter_results(spark, urls, *columns, policy=UrlPolicy(SITE_RULES)):
    rows = records(classify_urls(pages(spark, urls), policy), "page_id")
    return [tuple(row[name] for name in columns) for row in rows]


def first_matches(patterns, texts):
    return (
        WildcardAutomaton(patterns)
        .first_matches(Texts.of(pa.array(texts, pa.string())))
        .tolist()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 130),
    st.lists(GLOBS, max_size=30),
    st.lists(st.text("ab/é*\n", max_size=7), max_size=30),
)
def test_first_matching_pattern_agrees_with_regex_reference(padding, globs, texts):
    regexes = [
        "z" * (padding + 1),
        *("".join(map((STARS | SINGLES).get, tokens)) for tokens in globs),
    ]
    matches = (
        [n for n, regex in enumerate(regexes) if re.fullmatch(regex, text, re.DOTALL)]
        for text in texts
    )
    expected = [min(indices, default=NO_MATCH) for indices in matches]
    assert first_matches([regexes[0], *map("".join, globs)], texts) == expected


def test_handles_thousands_of_patterns_and_pattern_spanning_machine_words():
    patterns = [
        *(f"*.site{i}.example/**" for i in range(2_000)),
        "?" * 200,
        escape_pattern("[*]?\\"),
    ]
    texts = [
        *(f"www.site{i}.example/a" for i in range(0, 2_100, 7)),
        "é" * 200,
        "é" * 199,
        "[*]?\\",
    ]
    expected = [i if i < 2_000 else NO_MATCH for i in range(0, 2_100, 7)]
    assert first_matches(patterns, texts) == [*expected, 2_000, NO_MATCH, 2_001]


def test_rejects_automaton_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(wildcards, "MAX_STATES", 10)
    with pytest.raises(ValueError, match="11 states"):
        WildcardAutomaton(["0123456789"])


def test_selects_longest_site_rule_matching_whole_domain_labels_and_path_prefix(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://planet/.net/": ("planet", "/.net/", None, ALLOW),
        "http://É.org/fr/?to=http://example.com/de/": (
            "É.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        "http://casino.example.org/fr/\nx": (
            "casino.example.org",
            "/fr/\nx",
            "org/fr/",
            ALLOW,
        ),
    }
    assert collect_filter_results(
        spark, cases, "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_non_canonical_urls_cannot_bypass_rules(spark):
    cases = {
        "http://example.net?x": "example.net/",
        "http://me@example.com.:8080/de/": "example.com/de/",
        "http://example.com//fr/../%44e/./a+b%20c%/": "example.com/de/a+b c%/",
        "http://ex%61mple.com/../..\\de/x/..": "example.com/de/",
    }
    assert collect_filter_results(spark, cases, "rule", "verdict", "canonical_url") == [
        (None, BLOCK, url) for url in cases.values()
    ]


def test_default_blocklist_matches_whole_words(spark):
    blocked = [
        "m.adult-x.example.org/",
        "top10casino.example",
        "a.example/shop/Cart",
        "a.example/b/c.MP4?x=1",
    ]
    allowed = [
        "adulthood.example/",
        "a.example/adult.html",
        "a.example/cartoons",
        "node.js",
        "a.zip/",
    ]
    actual = collect_filter_results(
        spark, [f"https://{url}" for url in blocked + allowed], "verdict"
    )
    assert actual == [(BLOCK,)] * len(blocked) + [(ALLOW,)] * len(allowed)


def test_policy_tie_breaking_default_verdict_and_validation(spark):
    site_rules = [
        SiteRule(ALLOW, "a.example"),
        SiteRule(BLOCK, "A.example"),
        SiteRule(ALLOW, "b.example", ""),
    ]
    policy = UrlPolicy(
        site_rules,
        [GlobRule(ALLOW, "*/doc?/**"), GlobRule(BLOCK, "*/docs/**")],
        default=BLOCK,
    )
    urls = [
        "x://a.example/",
        "x://b.example",
        "x://b.example.org",
        "x://c.example/docs/1",
    ]
    assert collect_filter_results(spark, urls, "verdict", "pattern", policy=policy) == [
        (BLOCK, "a.example/**"),
        (ALLOW, "b.example"),
        (BLOCK, None),
        (ALLOW, "*/doc?/**"),
    ]
    for invalid_rule in (
        SiteRule("deny", "a.example"),
        SiteRule(BLOCK, "a.example", "docs"),
    ):
        with pytest.raises(ValueError):
            UrlPolicy([invalid_rule])


def test_handles_edge_case_rows(spark):
    urls = [None, "", "example.net/", f"http://a.example/{'deep/' * 20_000}setup.exe"]
    actual = collect_filter_results(spark, urls, "host", "rule", "verdict")
    assert actual == [*[("", None, ALLOW)] * 3, ("a.example", None, BLOCK)]
    assert (
        collect_filter_results(spark, urls, "verdict", policy=UrlPolicy(globs=()))
        == [(ALLOW,)] * 4
    )
    assert collect_filter_results(spark, []) == []

    pages_df = with_clashing_columns(pages(spark, urls)).selectExpr(
        "*", "'mine' AS host", "'mine' AS verdict"
    )
    pages_df = pages_df.union(pages_df).replace(0, None, "page_id")
    assert classify_urls(pages_df).filter("verdict = 'allow'").count() == 6
    assert_same_rows(drop_blocked_pages(pages_df), pages_df.filter("NOT page_id <=> 3"))


def test_query_site_rules_match_reference_sql(spark, sample):
    actual_df = url_filter(spark, sample).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, null, verdict) AS rule_verdict",
    )
    assert_same_rows(actual_df, run_named_sql("fitting_site_rules", sample))
