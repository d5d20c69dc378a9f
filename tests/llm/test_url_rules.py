"""Page addresses against rules written out by hand and a scan for every term."""

from __future__ import annotations

import re
from urllib.parse import unquote

from stayflow.llm.url_rules import SOFT, STRICT, judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SCHEMA = "page_id long, url string, host string, verdict int"

# Addresses made up for this test.
BY_HAND = {
    "https://m.Example.ORG/es/4?x=1": ("m.example.org", "/es/4", "example.org/es/", "block"),
    "https://casino.example.org/en/2": ("casino.example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "http://org": ("org", "", None, "allow"),
    "http://a.com/fr/casino": ("a.com", "/fr/casino", "com/fr/", "allow"),
    "http://a.com/FR/casino": ("a.com", "/FR/casino", None, "block"),
    "http://a.net?q=casino#x": ("a.net", "", None, "block"),
    "http://a.net/c%61sino/": ("a.net", "/c%61sino/", None, "block"),
    "http://a.net/casinos": ("a.net", "/casinos", None, "allow"),
    "http://essex.net/cheap": ("essex.net", "/cheap", None, "allow"),
    "http://essex.net/cheap-cheap": ("essex.net", "/cheap-cheap", None, "allow"),
    "http://essex.net/cheap_PILLS": ("essex.net", "/cheap_PILLS", None, "block"),
    "a.org/es/://b.com:80/de/://": ("b.com:80", "/de/://", None, "allow"),
    "a.org/es/": ("", "", None, "allow"),
    "casino": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://x.net/" + "cheap/" * 50_000: ("x.net", "/" + "cheap/" * 50_000, None, "allow"),
}


def test_rules_and_words(spark):
    rows = [*enumerate(BY_HAND), (0, "https://m.Example.ORG/es/4?x=1"), (None, "http://org")]
    got = judge_urls(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA), RULES).collect()
    assert len(got) == len(rows)
    urls = list(BY_HAND)
    for r in got:
        url = urls[r.page_id] if r.page_id is not None else "http://org"
        assert (r.host, r.path, r.rule, r.verdict) == BY_HAND[url], url


def test_stored_pages_match_a_search_for_each_term(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    urls = {r.page_id: r.url for r in pages.select("page_id", "url").collect()}

    def count(terms, url):
        return sum(re.search(rf"(?<![^\W_]){t}(?![^\W_])", unquote(url or "").lower()) is not None for t in terms)

    got = judge_urls(pages, {}).collect()
    assert len(got) == pages.count() and {r.verdict for r in got} == {"allow", "block"}
    for r in got:
        strict, soft = count(STRICT, urls[r.page_id]), count(SOFT, urls[r.page_id])
        assert (r.strict_terms, r.soft_terms, r.verdict) == (strict, soft, "block" if strict or soft > 1 else "allow")


def test_empty_table_and_no_terms(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
    row = judge_urls(spark.createDataFrame([(1, "http://casino.net/", "", 0)], SCHEMA), {}, (), ()).first()
    assert row.verdict == "allow"
