"""Verdicts on pages against rules applied one by one. All pages are made up for the tests."""

from __future__ import annotations

import re

from storelens.llm import urls

SCHEMA = "page_id long, url string, html string, address string, verdict int"


def judged(spark, pages, **options) -> dict[int, tuple]:
    rows = spark.createDataFrame([(i, *p, "x", 1) for i, p in enumerate(pages)], SCHEMA)
    return {r.page_id: (r.rule, r.verdict, r.alias) for r in urls.judge_pages(rows, **options).collect()}


def test_the_longest_fitting_rule_decides(spark, tmp_path):
    hosts = ["example.org", "m.Example.ORG", "notexample.org", "org", "x.com", "example.net", "com.net", "", "example.org:80"]
    ends = ["", "/", "/es", "/es/1", "/en/1", "/en/2?x=/es/", "/en/19#top", "/fr/1", "/de/", "?a=/de/", "#/es/"]
    pages = [f"{s}{h}{e}" for s in ("http://", "HTTPS://", "", "a://b://") for h in hosts for e in ends] + [None, "", "://", "x\ny://example.org/es/\n"]
    spark.createDataFrame([(i, u, None, "x", 1) for i, u in enumerate(pages)], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.page_verdicts(spark, str(tmp_path)).collect()}
    for i, url in enumerate(pages):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in urls.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert found[i] == (host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"), url
    assert len(found) == len(pages)


def test_aliases_of_blocked_pages_are_blocked(spark):
    canonical, refresh = '<head><LINK href="{}" rel=canonical></head>', "<meta http-equiv='Refresh' content='0; URL={}'>"
    pages = [
        ("http://a.net/1", canonical.format("https://example.org/es/1#top")),  # blocked by its target
        ("http://a.net/2", refresh.format("/1")),  # by a chain
        ("https://a.net/dir/3?x=1&y=2", None),  # by a page that points here
        ("http://b.net/4", canonical.format("//a.net/dir/3?x=1&amp;y=2")),
        ("http://b.net/5", refresh.format("http://a.net/1")),
        ("http://a.net/dir/6", canonical.format("3?x=1&y=2")),
        ("http://a.net/2", None),  # the same address again
        ("http://b.net/4#part", canonical.format("http://a.net/1")),
        # A rule allows one of these addresses, so the block isn't passed on; own rules stay.
        ("http://c.net/7", canonical.format("http://x.com/fr/")),
        ("http://c.net/8", canonical.format("http://c.net/7")),
        ("http://x.com/de/", refresh.format("http://c.net/8")),
        # Other kinds of links make no aliases.
        ("http://d.net/9", '<a href="http://example.org/es/1">x</a><link rel=next href="http://example.org/es/1">'),
        ("http://d.net/10", canonical.format("mailto:canonical@example.org")),
        ("http://d.net/11", canonical.format("")),
        (None, canonical.format("http://example.org/es/1")),
    ]
    found = judged(spark, pages)
    assert {i for i, v in found.items() if v == (None, "block", True)} == set(range(8))
    assert {i for i, v in found.items() if v == (None, "allow", False)} == {8, 9, 11, 12, 13, 14}
    assert found[10] == ("com/de/", "block", False)


def test_redirects_seen_by_a_crawler_and_hubs(spark):
    pages = [(f"http://a.net/{i}", "") for i in range(60)] + [("http://hub.net/", "")]
    moved = [(f"http://a.net/{i}", "http://hub.net/") for i in range(50)] + [("http://hub.net/", "http://bad.net/x"), (None, "http://bad.net/x")]
    redirects = spark.createDataFrame(moved, "source string, target string")
    found = judged(spark, pages, redirects=redirects, rules=[urls.Rule("block", "bad.net", "/")])
    assert {i for i, v in found.items() if v[1] == "block"} == {*range(50), 60}
    assert judged(spark, [], redirects=redirects) == {}
