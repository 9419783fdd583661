"""URL verdicts against a plain search through all rules."""

import itertools
import random

import pytest

from arrlens.llm.url_filter import filter_urls

RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/es/a", "allow"),
    ("net", "/es/ab", "block"),
    ("net", "/es/ab", "allow"),
    ("a.net", "", "block"),
    ("", "/x", "block"),
]


def made_up_urls():
    """Urls made up from few parts, with odd ones."""
    hosts = ["com", "example.com", "www.example.com", "m.www.EXAMPLE.com", "xexample.com", "net", "a.net", "b.a.net", "com.", "", ".net", "é.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/x/y", "/es/", "/es/a/b", "/es/abc", "/EN/", "//en/", "/x", "/es/ab?/en/", "?/en/", "#/es/"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "example.com/en/", "://net/es/", "a://b://net/es/", "http://net/es/\n?x", "http://net/" + "es/" * 5000]
    random.Random(1).shuffle(urls)
    return urls + urls[:20]


def plain_verdict(url):
    _, mark, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h), len(p), verdict == "block", h.lower() + p, verdict)
        for h, p, verdict in RULES
        if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("most_rules", [100, 0])
def test_verdicts_match_a_search_through_all_rules(spark, most_rules):
    urls = made_up_urls()
    rows = [(i, u, "host", "rule") for i, u in enumerate(urls)] + [(None, "http://net/es/", None, None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string").repartition(3)
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = filter_urls(pages, rules, most_rules=most_rules).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *plain_verdict(u)) for i, u, *_ in rows), key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    for most_rules in (0, -1):
        assert [tuple(r) for r in filter_urls(pages, rules, "block", most_rules=most_rules).collect()] == [(1, "a.com", "/", None, "block")]
    assert filter_urls(pages.limit(0), rules).count() == 0
