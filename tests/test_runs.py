"""Run rules on small hand-built polls.

All ids, lines and statuses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pollwise import schemas
from pollwise.operators import runs, scans

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def poll(run, seq, log_body, status_body, log_http=200, status_http=200, ws="w1", item="i1"):
    at = T0 + dt.timedelta(minutes=seq)
    return (ws, item, run, seq, f"r-{run}-{seq}", at, at, log_http, log_body, status_http, status_body)


ROWS = [
    poll("a", 1, '{"value":["x","y","x"]}', '{"status":"InProgress"}'),
    poll("a", 1, '{"value":["x","y","x"]}', '{"status":"InProgress"}'),  # landed twice
    poll("a", 2, '{"value":["y","z",null,1,"1"]}', '{"status":"Completed"}'),
    poll("a", 3, '{"value":["after stop"]}', '{"status":"Completed"}'),
    poll("b", 1, '{"value":["b1"]}', '{"error":"boom"}', status_http=500),
    poll("c", 1, "{}", '{"status":"completed"}'),
    poll("c", 2, '{"value":null}', None, status_http=None),
    poll("d", 1, '{"value":"not an array"}', '{"status":"Completed"}'),
    poll("e", 2, '{"value":["e"]}', '{"status":" Failed"}'),
    poll("f", 1, '{"value":["f"]}', '{"status":"Cancelled","failureReason":"x"}'),
    poll("A", 1, '{"value":["x"]}', '{"status":"Failed"}'),
    poll("g", 1, '{"value":["g"', '{"status":"Completed"}'),
    poll("h", 1, '{"value":["h"]}', "<html>bad gateway</html>", status_http=200),
    poll("i", 1, '{"value":[]}', '{"status":null}'),
]


@pytest.fixture(scope="module")
def polls(spark):
    return spark.createDataFrame(ROWS, schemas.POLLS)


def by_run(rows, *cols):
    return {r["run_id"]: tuple(r[c] for c in cols) for r in rows}


def test_flags(polls):
    got = by_run(runs.flag_poll_errors(polls).where("poll_seq = 1 OR run_id IN ('c')").collect(), "log_error", "status_error")
    assert got["a"] == (False, False)
    assert got["b"] == (False, True)
    assert got["d"] == (True, False)
    assert got["g"] == (True, False)
    assert got["h"] == (False, True)
    assert got["i"] == (False, False)


def test_statuses(polls):
    rows = runs.poll_statuses(polls).collect()
    got = {(r["run_id"], r["poll_seq"]): (r["status"], r["is_terminal"]) for r in rows}
    assert got[("c", 1)] == ("completed", False)
    assert got[("e", 2)] == (" Failed", False)
    assert got[("f", 1)] == ("Cancelled", True)
    assert got[("i", 1)] == (None, False)
    assert got[("b", 1)] == (None, False)
    assert len(rows) == len({(r[2], r[3]) for r in ROWS})


def test_outcomes(polls):
    got = by_run(runs.run_outcomes(polls).collect(), "outcome", "terminal_status", "stop_poll_seq", "n_polls")
    assert got["a"] == ("success", "Completed", 2, 2)
    assert got["A"] == ("failed", "Failed", 1, 1)
    assert got["b"] == ("error", None, 1, 1)
    assert got["c"] == ("error", None, 2, 2)
    assert got["d"] == ("error", None, 1, 1)
    assert got["e"] == ("running", None, None, 1)
    assert got["f"] == ("failed", "Cancelled", 1, 1)
    assert got["i"] == ("running", None, None, 1)


def test_events_of_a_run(polls):
    rows = runs.run_log_events(polls).where("run_id = 'a'").orderBy("event_seq").collect()
    got = [(r["event_seq"], r["poll_seq"], r["pos"], r["kind"], r["line"], r["status"]) for r in rows]
    assert got == [
        (1, 1, 0, "log", "x", None),
        (2, 1, 1, "log", "y", None),
        (3, 2, 1, "log", "z", None),
        (4, 2, 2, "log", None, None),
        (5, 2, 3, "log", "1", None),
        (6, 2, None, "status", None, "Completed"),
    ]


def test_error_stop_keeps_lines_without_status(polls):
    rows = runs.run_log_events(polls).where("run_id IN ('b', 'c', 'd')").collect()
    assert [(r["run_id"], r["kind"], r["line"]) for r in rows] == [("b", "log", "b1")]


def test_until_terminal(polls):
    rows = runs.until_terminal(polls).where("run_id = 'a'").orderBy("poll_seq").collect()
    assert [(r["poll_seq"], r["is_stop"]) for r in rows] == [(1, False), (2, True)]


def test_explode_keeps_repeats_and_ignores_stop(polls):
    rows = runs.explode_log_lines(polls).where("run_id = 'a'").collect()
    assert len(rows) == 3 + 5 + 1
    assert sorted(r["pos"] for r in rows if r["poll_seq"] == 1) == [0, 1, 2]


def test_unseen_lines_matches_null(polls, spark):
    emitted = spark.createDataFrame(
        [("w1", "i1", "a", None), ("w1", "i1", "a", "x"), ("w1", "i1", "a", "x"), ("w1", "i1", "zz", "x")],
        schemas.EMITTED_LINES,
    )
    got = {r["line"] for r in runs.unseen_lines(polls, emitted).where("run_id = 'a'").collect()}
    assert got == {"y", "z", "1", "after stop"}


def test_sequence_events_and_status(polls):
    events = runs.run_log_events(polls).drop("event_seq")
    again = runs.sequence_events(events).where("run_id = 'a'").orderBy("event_seq").collect()
    assert [r["line"] for r in again][:2] == ["x", "y"] and again[-1]["kind"] == "status"
    statuses = {(r["run_id"], r["poll_seq"]): r["status"] for r in runs.extract_status(polls).collect()}
    assert statuses[("c", 1)] == "completed" and statuses[("b", 1)] is None


def test_event_numbers_span_poll_blocks(spark):
    """Numbers run on across polls far apart (several offset blocks) and
    equal a brute-force numbering by (poll_seq, pos)."""
    step = (1 << scans.BLOCK_BITS) + 7
    rows = []
    for k in range(6):
        seq = k * step + 1  # poll numbers begin at 1
        rows.append(poll("long", seq, '{"value":["l%d","l%d","shared"]}' % (k, k + 100), '{"status":"InProgress"}'))
    rows.append(poll("long", 6 * step, '{"value":["last"]}', '{"status":"Completed"}'))
    rows.append(poll("long", 6 * step + 1, '{"value":["after"]}', '{"status":"Completed"}'))
    rows.append(poll("short", 3, '{"value":["s"]}', '{"status":"InProgress"}'))
    got = runs.run_log_events(spark.createDataFrame(rows, schemas.POLLS)).collect()
    long = sorted((r["event_seq"], r["line"], r["kind"]) for r in got if r["run_id"] == "long")
    seen, expected = set(), []
    for seq, _, body in sorted((r[3], r[4], r[8]) for r in rows if r[2] == "long" and r[3] <= 6 * step):
        for line in body.split("[")[1].rstrip("]}").replace('"', "").split(","):
            if line not in seen:
                seen.add(line)
                expected.append(line)
    assert [(n, line) for n, line, _ in long[:-1]] == list(enumerate(expected, start=1))
    assert long[-1] == (len(expected) + 1, None, "status")
    assert sorted((r["event_seq"], r["line"]) for r in got if r["run_id"] == "short") == [(1, "s")]
