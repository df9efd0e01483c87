"""Reports over a handful of polls, submissions and events made up for the test, checked by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pollwise import jobs, schemas


def at(second: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 23, 59) + dt.timedelta(seconds=second)


def poll(run: str, seq: int, lines: list, status: str, polled: int, ingested: int) -> tuple:
    body = json.dumps({"value": lines})
    return "w", "i", run, seq, f"{run}/{seq}", at(polled), at(ingested), 200, body, 200, json.dumps({"status": status})


POLLS = [
    poll("r1", 1, ["a", "a", "b"], "InProgress", 0, 10),
    poll("r1", 2, ["b", "c"], "InProgress", 30, 100),
    poll("r1", 2, ["b", "c"], "InProgress", 30, 100),
    poll("r1", 3, ["c"], "Completed", 60, 90),
    poll("r1", 4, ["c", "d", None], "Completed", 120, 130),
    poll("r2", 1, ["x"], "Running", 200, 201),
]
EVENTS = [(1, "x", 0), (1, "x", 0), (2, "x", 1)]
R1, R2 = ("w", "i", "r1"), ("w", "i", "r2")
DAYS = dt.date(2026, 1, 1), dt.date(2026, 1, 2)

EXPECTED = {
    "late_polls": [(*R1, 2, at(30), at(100), 70.0)],
    "polls_after_terminal": [(*R1, 3, 1, 2)],
    "snapshot_overlap": [(*R1, 6, 3, 2.0), (*R2, 1, 1, 1.0)],
    "run_durations": [(*R1, "success", at(0), at(60), 60.0)],
    "workspace_daily_outcomes": [("w", DAYS[0], "success", 1), ("w", DAYS[1], "running", 1)],
    "status_timeline": [
        (*R1, 1, "InProgress", 1, 2, 2, at(0), at(30)),
        (*R1, 2, "Completed", 3, 4, 2, at(60), at(120)),
        (*R2, 1, "Running", 1, 1, 1, at(200), at(200)),
    ],
    "top_noisy_items": [(1, "w", "i", 2, 4)],
    "repeated_lines_in_snapshot": [(*R1, "a", 2, 1)],
    "orphan_polls": [(*R2, 1, at(200))],
    "submission_wait_times": [(7, *R1, 10.0, 10.0)],
    "event_redelivery_report": [(*R1, 4, 3, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    events = [(i, *R1, at(second), json.dumps({"log": line})) for i, line, second in EVENTS]
    events.append((3, *R1, at(2), '{"status": "Completed"}'))
    submissions = [(7, "w", "i", "RunNotebook", at(-10), '{"id": "r1"}'), (8, "w", "i", "RunNotebook", at(0), "{}")]
    for name, rows, schema in [("polls", POLLS, schemas.POLLS), ("trigger_events", events, schemas.TRIGGER_EVENTS), ("submissions", submissions, schemas.SUBMISSIONS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, folder, name):
    assert sorted(map(tuple, getattr(jobs, name)(spark, folder).collect())) == EXPECTED[name]


def test_landing_delays(spark, folder):
    found = {r["day"]: (r["n_polls"], r["max_lag_s"], r["p99"]) for r in jobs.approx_ingest_lag_quantiles(spark, folder).collect()}
    assert found == {DAYS[0]: (2, 70.0, 70.0), DAYS[1]: (3, 30.0, 30.0)}


def test_messages(spark, folder):
    found = {(r["source"], r["source_id"]): (r["kind"], r["level_no"], r["message"]) for r in jobs.render_run_messages(spark, folder).collect()}
    assert {key: value[:2] for key, value in found.items()} == {
        ("submission", 7): ("submitted", 20),
        ("submission", 8): ("rejected", 40),
        ("event", 1): ("log", 20),
        ("event", 2): ("log", 20),
        ("event", 3): ("success", 20),
    }
    assert "r1" in found["submission", 7][2] and found["event", 1][2] == "x"


def test_handled_events_are_logged(spark, folder):
    assert [r["outcome"] for r in jobs.trigger_event_handling(spark, folder).collect()] == ["success"]
    logged = spark.table("telemetry_silver.handled_events").select("source_id", "kind").collect()
    assert sorted(map(tuple, logged)) == [(1, "log"), (2, "log"), (3, "success")]
