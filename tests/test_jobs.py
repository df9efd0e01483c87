"""Publishing jobs are safe to repeat; approximate queries stay within their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import normalize
from landed import data_dir
from pollwise import RUN, jobs
from pollwise.operators import run_reports
from pollwise.operators.runs import RunPlan
from pollwise.sources.tables import read_table

SF = "sf0.01"


def rows(df):
    return normalize(df.collect())


def test_land_polls_bronze_twice(spark):
    folder = data_dir(SF)
    first = rows(jobs.land_polls_bronze(spark, folder))
    second = rows(jobs.land_polls_bronze(spark, folder))
    assert first == second
    distinct = read_table(spark, folder, "polls").dropDuplicates(["workspace_id", "item_id", "run_id", "poll_seq"])
    assert len(first) == distinct.count()


def test_incremental_second_load_is_empty(spark, tmp_path):
    from pollwise.operators import incremental

    folder = data_dir(SF)
    polls = read_table(spark, folder, "polls")
    emitted = read_table(spark, folder, "emitted_lines")
    store = str(tmp_path / "emitted")
    first = incremental.load_new_lines(spark, polls, emitted, store).count()
    assert first == jobs.incremental_new_lines(spark, folder, str(tmp_path / "other")).count()
    assert jobs.incremental_new_lines(spark, folder, str(tmp_path / "other")).count() == 0
    assert incremental.load_new_lines(spark, polls, emitted, store).count() == 0


def test_save_session_logs_twice(spark):
    folder = data_dir(SF)
    once = rows(jobs.save_session_logs(spark, folder))
    twice = rows(jobs.save_session_logs(spark, folder))
    assert once == twice
    assert len(once) == jobs.filter_log_level(spark, folder).count()


def test_setup_lakehouse_layers(spark):
    folder = data_dir(SF)
    got = {r["layer"]: (r["n_tables"], r["n_rows"]) for r in jobs.setup_lakehouse_layers(spark, folder).collect()}
    n = read_table(spark, folder, "polls").distinct().count()
    assert got == {"telemetry_bronze": (1, n), "telemetry_silver": (0, 0), "telemetry_gold": (0, 0), "asset_master": (0, 0)}


def test_job_run_monitor_matches_parts(spark):
    folder = data_dir(SF)
    ledger = {tuple(r[c] for c in RUN): r for r in jobs.job_run_monitor(spark, folder).collect()}
    outcomes = {tuple(r[c] for c in RUN): r for r in jobs.run_outcomes(spark, folder).collect()}
    assert ledger.keys() == outcomes.keys()
    for k, o in outcomes.items():
        assert (ledger[k]["outcome"], ledger[k]["stop_poll_seq"]) == (o["outcome"], o["stop_poll_seq"])


def test_approx_distinct_lines_within_five_percent(spark):
    folder = data_dir(SF)
    plan = RunPlan(read_table(spark, folder, "polls"))
    exact = {
        (r[0], r[1]): r[2]
        for r in plan.first_seen.where("line IS NOT NULL").groupBy("workspace_id", "item_id")
        .agg(F.countDistinct("line")).collect()
    }
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_lines_per_item(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def _rank_ok(values, q, got):
    n = len(values)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - exact_rank) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_approx_duration_percentiles(spark, folder):
    path = data_dir(folder)
    plan = RunPlan(read_table(spark, path, "polls"))
    durations = {}
    for r in run_reports.run_durations(plan, plan.outcomes()).where("duration_s IS NOT NULL").collect():
        durations.setdefault((r["workspace_id"], r["item_id"]), []).append(r["duration_s"])
    for r in jobs.approx_duration_percentiles(spark, path).collect():
        values = durations[(r["workspace_id"], r["item_id"])]
        assert r["n_runs"] == len(values)
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, q, r[c])


def test_approx_top_log_lines(spark):
    folder = data_dir(SF)
    plan = RunPlan(read_table(spark, folder, "polls"))
    n_runs = plan.facts.select(*RUN).distinct().count()
    exact = {r[0]: r[1] for r in plan.first_seen.where("line IS NOT NULL").groupBy("line").count().collect()}
    got = {r["line"]: r["est_runs"] for r in jobs.approx_top_log_lines(spark, folder).collect()}
    for line, n in exact.items():
        if n >= 0.01 * n_runs:
            assert line in got
        if n < 0.005 * n_runs:
            assert line not in got
    for line, est in got.items():
        assert abs(est - exact[line]) <= 0.005 * n_runs


def test_sample_runs_by_outcome(spark):
    folder = data_dir(SF)
    first = rows(jobs.sample_runs_by_outcome(spark, folder))
    assert first == rows(jobs.sample_runs_by_outcome(spark, folder))
    outcomes = {tuple(r[c] for c in RUN): r["outcome"] for r in jobs.run_outcomes(spark, folder).collect()}
    sample = jobs.sample_runs_by_outcome(spark, folder).collect()
    assert len({tuple(r[c] for c in RUN) for r in sample}) == len(sample)
    for r in sample:
        assert outcomes[tuple(r[c] for c in RUN)] == r["outcome"]
    f = 0.1
    for outcome in set(outcomes.values()):
        n = sum(1 for o in outcomes.values() if o == outcome)
        k = sum(1 for r in sample if r["outcome"] == outcome)
        assert abs(k - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_workspace_concurrency_brute_force(spark, folder):
    path = data_dir(folder)
    got = sorted(tuple(r) for r in jobs.workspace_concurrency(spark, path).collect())
    spans = run_reports.run_starts(RunPlan(read_table(spark, path, "polls")), kept_only=True)
    spans = spans.where("first_polled_at IS NOT NULL").collect()
    want = []
    for ws in {r["workspace_id"] for r in spans}:
        intervals = [(r["first_polled_at"], r["last_polled_at"]) for r in spans if r["workspace_id"] == ws]
        best = (0, None)
        for start, _ in sorted(intervals):
            n = sum(1 for a, b in intervals if a <= start <= b)
            if n > best[0]:
                best = (n, start)
        want.append((ws, *best))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_item_failure_streaks_brute_force(spark, folder):
    path = data_dir(folder)
    got = sorted(tuple(r) for r in jobs.item_failure_streaks(spark, path).collect())
    plan = RunPlan(read_table(spark, path, "polls"))
    outcome = {tuple(r[c] for c in RUN): r["outcome"] for r in plan.outcomes().collect()}
    items = {}
    for r in run_reports.run_starts(plan).where("first_polled_at IS NOT NULL").collect():
        key = tuple(r[c] for c in RUN)
        if outcome[key] != "running":
            items.setdefault(key[:2], []).append((r["first_polled_at"], key[2], outcome[key] in ("failed", "error")))
    want = []
    for item, runs_ in items.items():
        current = longest = 0
        last_success = None
        for start, _, failing in sorted(runs_):
            if failing:
                current += 1
                longest = max(longest, current)
            else:
                current, last_success = 0, start
        want.append((*item, len(runs_), current, longest, last_success))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_resubmit_after_failure_brute_force(spark, folder):
    path = data_dir(folder)
    got = sorted(tuple(r) for r in jobs.resubmit_after_failure(spark, path).collect())
    accepted = [r for r in jobs.validate_submissions(spark, path).collect() if r["accepted"]]
    want = []
    for r in jobs.run_outcomes(spark, path).collect():
        key = tuple(r[c] for c in RUN)
        if r["outcome"] not in ("failed", "error"):
            continue
        mine = [s for s in accepted if tuple(s[c] for c in RUN) == key]
        if not mine:
            continue
        t = min(s["submitted_at"] for s in mine)
        later = sorted(
            (s["submitted_at"], s["submission_id"], s["run_id"])
            for s in accepted
            if (s["workspace_id"], s["item_id"]) == key[:2] and s["submitted_at"] > t
        )
        nxt = later[0] if later else None
        want.append(
            (*key, r["outcome"], t, nxt and nxt[2], nxt and nxt[0], (nxt[0] - t).total_seconds() if nxt else None)
        )
    assert got == sorted(want)


def test_read_polls_json_lines_round_trip(spark, tmp_path):
    from pollwise.sources.tables import read_polls

    polls = read_table(spark, data_dir("odd"), "polls")
    path = str(tmp_path / "landed_json")
    # Land the times with microseconds, as the poll service records them.
    polls.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_polls(spark, path, "json")
    assert back.schema == polls.schema
    assert normalize(back.collect()) == normalize(polls.collect())
