"""Failure prediction on past runs, and what recovery and setup jobs save."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from landed import data_dir
from pollwise import jobs, schemas
from pollwise.operators import backtest, failures
from pollwise.operators.runs import RunPlan
from pollwise.sources import lakehouse
from pollwise.sources.tables import read_table

CUT = datetime(2026, 3, 21, tzinfo=timezone.utc)


def test_early_lines_rank_failing_runs_higher_and_later_facts_do_not_matter(spark):
    polls = read_table(spark, data_dir("sf0.01"), "scheduled_polls")
    scored = {r.run_id: r for r in backtest.failure_risk_backtest(polls, CUT).collect()}
    failed, fine = ([r.risk for r in scored.values() if r.failed == kind] for kind in (True, False))
    pairs = [(a > b) + (a == b) / 2 for a in failed for b in fine]
    assert sum(pairs) / len(pairs) >= 0.75
    assert all(r.started_at.astimezone(timezone.utc) >= CUT for r in scored.values())
    # Runs that end the other way after the cut get the same risk.
    swapped = F.regexp_replace(F.regexp_replace(F.regexp_replace("status_body", '"Completed"', "<>"), '"Failed"', '"Completed"'), "<>", '"Failed"')
    changed = polls.withColumn("status_body", F.when(F.col("polled_at") < F.lit(CUT), F.col("status_body")).otherwise(swapped))
    again = {r.run_id: r for r in backtest.failure_risk_backtest(changed, CUT).collect()}
    same = [run for run in scored if run in again and scored[run].failed != again[run].failed]
    assert len(same) > len(scored) / 2
    assert all(abs(again[run].risk - scored[run].risk) < 1e-9 for run in same)


def test_backtest_with_nothing_to_learn_from(spark):
    polls = read_table(spark, data_dir("sf0.001"), "scheduled_polls")
    early = datetime(2026, 1, 1, tzinfo=timezone.utc)
    risks = {r.risk for r in backtest.failure_risk_backtest(polls, early).collect()}
    assert risks == {0.5}
    assert backtest.failure_risk_backtest(polls.limit(0), CUT).collect() == []


def test_recovered_lines_come_once_and_in_order(spark):
    """The polls are made up for the test."""
    names = [part.split()[0] for part in schemas.POLLS.split(", ")]

    def poll(seq, http, lines, status="InProgress"):
        known = {"workspace_id": "w", "item_id": "i", "run_id": "r", "poll_seq": seq, "log_http": http, "status_http": 200}
        known |= {"log_body": json.dumps({"value": lines}), "status_body": json.dumps({"status": status})}
        return tuple(known.get(name) for name in names)

    polls = [poll(1, 200, ["a"]), poll(2, 503, ["lost"]), poll(3, 200, ["a", "b", None]), poll(5, 200, ["c", "b"], "Completed"), poll(6, 200, ["after"])]
    plan = RunPlan(spark.createDataFrame(polls, schemas.POLLS))
    lines = failures.recovered_lines(plan)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [(1, "b"), (2, None), (3, "c")]
    assert [tuple(r)[3:] for r in failures.recover_broken_follows(plan, lines).collect()] == [("success", "Completed", 5, 1, 3)]


def test_failed_steps_are_saved_with_their_sessions(spark):
    folder = data_dir("sf0.01")
    found = jobs.setup_failure_records(spark, folder).collect()
    saved = lakehouse.read_session_logs(spark, lakehouse.storage_root(spark, "setup_failure_records", folder), schemas.TAGGED_LOGS)
    sessions = {r.log_session_id for r in found}
    others = [r for r in jobs.save_session_logs(spark, folder).collect() if r.log_session_id in sessions]
    assert found and saved.count() == len(found) + len(others)
    assert {r.message for r in found} <= {r.message for r in saved.where("record_id is null").collect()}


def test_line_is_taken_apart_once_for_all_its_numbers(spark):
    signs = spark.createDataFrame([("read 3 of 100 rows",)], "line string").select(backtest.line_signs(F.col("line")).alias("signs"))
    assert signs._jdf.queryExecution().analyzed().toString().count("regexp_replace") <= 4  # three, and one in a column's name at most
    found = signs.first().signs
    assert found[0] == "read # of # rows"
    assert found[1:] == [f"read # of # rows|{place}|{step}" for place, steps in ((0, 6), (1, 19)) for step in range(steps + 1)]
