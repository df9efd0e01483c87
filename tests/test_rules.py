"""Submission, follower-event and setup-parameter rules on hand-built rows.

All ids, bodies and tenants below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pollwise import schemas
from pollwise.operators import followers, submissions

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def test_validate_submissions(spark):
    bodies = [
        '{"id":"run-1"}',
        '{"id":" "}',
        '{"id":""}',
        '{"id":null}',
        '{"id":0}',
        '{"error":"denied"}',
        "not json",
        None,
        '{"id":"run-1"}',
    ]
    rows = [(n, "w", "i", "RunNotebook", T0, b) for n, b in enumerate(bodies)]
    rows.append(rows[0])  # landed twice
    got = {
        r["submission_id"]: (r["run_id"], r["accepted"])
        for r in submissions.validate_submissions(spark.createDataFrame(rows, schemas.SUBMISSIONS)).collect()
    }
    assert len(got) == len(bodies)
    assert got[0] == ("run-1", True)
    assert got[1] == (" ", True)
    assert got[2] == ("", False)
    assert got[3] == (None, False)
    assert got[4] == ("0", True)
    assert got[5] == (None, False)
    assert got[6] == (None, False)
    assert got[7] == (None, False)


def test_endpoints(spark):
    rows = [(1, "ws 1", "it/2", "RunNotebook", T0, '{"id":"R"}')]
    validated = submissions.validate_submissions(spark.createDataFrame(rows, schemas.SUBMISSIONS))
    r = submissions.submission_endpoints(validated, "https://svc.test").first()
    assert r["log_url"] == "https://svc.test/v1/workspaces/ws 1/items/it/2/jobs/R/getLog"
    assert r["status_url"] == "https://svc.test/v1/workspaces/ws 1/items/it/2/jobs/instances/R"


def test_classify_and_decide(spark):
    bodies = [
        '{"log":"start"}',
        '{"log":null,"status":"Failed"}',
        '{"heartbeat":3}',
        '{"log":"start"}',
        '{"status":"Completed"}',
        '{"log":"after"}',
    ]
    rows = [(n, "w", "i", "r", T0 + dt.timedelta(seconds=n), b) for n, b in enumerate(bodies)]
    rows += [(10, "w", "i", "s", T0, None), (11, "w", "i", "s", T0, "{}")]
    rows += [(20, "w", "i", "t", T0, '{"status":null}'), (21, "w", "i", "u", T0, '{"log":"only"}')]
    events = spark.createDataFrame(rows, schemas.TRIGGER_EVENTS)
    labels = {r["event_id"]: (r["label"], r["line"], r["status"]) for r in followers.classify_events(events).collect()}
    assert labels[0] == ("log", "start", None)
    assert labels[1] == ("log", None, None)
    assert labels[2] == ("other", None, None)
    assert labels[4] == ("success", None, "Completed")
    assert labels[10] == ("empty", None, None)
    assert labels[11] == ("empty", None, None)
    assert labels[20] == ("failed", None, None)
    decided = {
        r["run_id"]: (r["outcome"], r["decided_event_id"], r["n_log_events"], r["n_lines"])
        for r in followers.trigger_event_handling(events).collect()
    }
    assert decided["r"] == ("other", 2, 2, 2)
    assert decided["s"] == ("error", 10, 0, 0)
    assert decided["t"] == ("failed", 20, 0, 0)
    assert decided["u"] == ("running", None, 1, 1)
    handled = followers.handled_event_records(events).select("source_id").collect()
    assert {r["source_id"] for r in handled} == {0, 1, 10, 20, 21}  # event 2 decides run r, but has nothing to log


def test_failed_setup_step(spark):
    rows = spark.createDataFrame([("setup", 1, "step_failed", "no access")], "source string, source_id long, kind string, detail string")
    record = followers.render_messages(rows).first()
    assert record["level_no"] == 40 and "no access" in record["message"]
