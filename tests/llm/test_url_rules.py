"""URL rules against a plain test of every rule on made-up URLs."""

from __future__ import annotations

import itertools
import random
import re

from pollwise.llm.url_rules import judge_urls


def _brute_force(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = [r for r in rules if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1] or "")]
    best = max(fits, key=lambda r: (len(r[0] + (r[1] or "")), r[2] == "block"), default=None)
    return host, path, best and best[0] + (best[1] or ""), best[2] if best else "allow"


def test_equals_testing_every_rule(spark):
    rng = random.Random(2)
    labels = ["a", "b", "example", "net", "com"]
    hosts = [".".join(x) for n in (1, 2, 3, 4) for x in itertools.product(labels, repeat=n)]
    rules = [(rng.choice(hosts), rng.choice(["/", "/en/", "", None, "/en/x"]), rng.choice(["allow", "block"])) for _ in range(60)]
    rules += [("net", "/", "block"), ("net", "/", "allow"), ("", "/", "block"), (None, "/", "block")]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/en/x?y=://b', '/en', '#a', '?/en/'])}" for _ in range(600)]
    urls += [None, "", "a.net/en/", "HTTP://X.NET/en/", "x://net", "://", "http://.net/", "http://net./", "http://a\nb.net/\n"]
    rows = list(enumerate(urls)) + [(1, urls[1])]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, action string"))
    result = found.collect()
    assert len(result) == len(rows)
    assert {r.page_id: tuple(r)[1:] for r in result} == {key: _brute_force(url, rules) for key, url in rows}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "clash")], "page_id long, url string, host string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, action string")
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.net", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []
