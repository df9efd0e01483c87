"""Log records of run lines and hits of URL rules, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pollwise.operators.addresses import url_rule_hits
from pollwise.operators.run_records import run_log_records
from pollwise.operators.runs import RunPlan
from pollwise.schemas import PAGES, POLLS, URL_RULES

T = dt.datetime(2026, 3, 1, 8, 15, 0, 250000)
LINES = {
    "2026-03-01 08:15:00,250 ERROR   lost\n  at step 2\t ": (T, 40, "lost\n  at step 2\t "),
    "2026-03-01 08:15:00,250   WARN": (T, 30, ""),
    "2026-03-01 08:15:00,250 FATAL ": (T, 50, ""),
    "2026-02-30 08:15:00,250 ERROR no such day": (None, 20, "2026-02-30 08:15:00,250 ERROR no such day"),
    "2026-03-01 24:00:00,000 ERROR no such hour": (None, 20, "2026-03-01 24:00:00,000 ERROR no such hour"),
    "2026-03-01 08:15:00,250 ERRORS x": (None, 20, "2026-03-01 08:15:00,250 ERRORS x"),
    "2026-03-01 08:15:00,250 INFO\nx": (None, 20, "2026-03-01 08:15:00,250 INFO\nx"),
    "2026-03-01 08:15:00,250 info x": (None, 20, "2026-03-01 08:15:00,250 info x"),
    " 2026-03-01 08:15:00,250 INFO x": (None, 20, " 2026-03-01 08:15:00,250 INFO x"),
    "": (None, 20, ""),
    None: (None, 20, None),
}


def test_run_log_records(spark):
    body = json.dumps({"value": list(LINES)})
    polls = spark.createDataFrame([("w", "i", "r", 1, "q", T, T, 200, body, 200, "{}")], POLLS)
    rows = run_log_records(RunPlan(polls)).orderBy("event_seq").collect()
    assert [(r["logged_at"], r["level_no"], r["message"]) for r in rows] == list(LINES.values())


def test_url_rule_hits(spark):
    urls = ["https://me:pw@A.Example.com:80/de/1?x", "http://example.com", "http://badexample.com/de/1", "http://b.org/de?y#z", "no address", None, "http://b.org/de?y#z"]
    rules = [(1, "EXAMPLE.com", "/de/", "block"), (2, "example.com", None, "allow"), (3, None, "/de", "block"), (4, "example.com", None, "block"), (5, "b.org", "/DE", "allow"), (6, None, None, "allow")]
    found = url_rule_hits(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame([*rules, rules[0]], URL_RULES))
    assert sorted(map(tuple, found.collect())) == [(1, "block", 1, 1), (2, "allow", 2, 1), (3, "block", 4, 3), (4, "block", 2, 0), (5, "allow", 0, 0), (6, "allow", 5, 0)]
