"""Rare lines and failure risk against brute-force counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from landed import data_dir
from pollwise import RUN
from pollwise.operators import learned
from pollwise.operators.run_reports import run_starts
from pollwise.operators.runs import RunPlan
from pollwise.sources.tables import read_table


def test_rare_lines_brute_force(spark):
    plan = RunPlan(read_table(spark, data_dir("sf0.01"), "polls"))
    starts = run_starts(plan).where("first_polled_at IS NOT NULL").toPandas()
    lines = plan.first_seen.where("line IS NOT NULL").select(*RUN, "line").toPandas()
    lines["template"] = lines["line"].str.replace(r"[0-9]+", "#", regex=True)
    order = {}
    for (ws, item), g in starts.sort_values(["first_polled_at", "run_id"]).groupby(["workspace_id", "item_id"]):
        for i, run in enumerate(g["run_id"]):
            order[(ws, item, run)] = i
    seen = {}
    for r in lines.drop_duplicates(["workspace_id", "item_id", "run_id", "template"]).itertuples():
        if (r.workspace_id, r.item_id, r.run_id) in order:
            seen.setdefault((r.workspace_id, r.item_id, r.template), []).append(order[(r.workspace_id, r.item_id, r.run_id)])
    want = set()
    for r in lines.itertuples():
        key = (r.workspace_id, r.item_id, r.run_id)
        if key not in order:
            continue
        prior = order[key]
        with_t = sum(1 for o in seen[(r.workspace_id, r.item_id, r.template)] if o < prior)
        if prior >= learned.MIN_PRIOR_RUNS and with_t <= learned.RARE_SHARE * prior:
            want.add((*key, r.line, prior, with_t))
    got = {
        (r["workspace_id"], r["item_id"], r["run_id"], r["line"], r["prior_runs"], r["prior_with_template"])
        for r in learned.rare_line_anomalies(plan).collect()
    }
    assert got == want


def test_failure_risk_brute_force(spark):
    """Held-out runs get exactly the Naive Bayes score a direct count gives."""
    plan = RunPlan(read_table(spark, data_dir("sf0.01"), "polls"))
    outcomes = plan.outcomes().persist()
    held = F.pmod(F.xxhash64(*RUN), F.lit(4)) == 0
    # Hide the outcome of a quarter of the finished runs and score them.
    masked = outcomes.withColumn(
        "outcome", F.when(held & (F.col("outcome") != "running"), F.lit("running")).otherwise(F.col("outcome"))
    )
    got = {tuple(r[c] for c in RUN): r["risk"] for r in learned.failure_risk_scores(plan, masked).collect()}

    events = plan.log_events().toPandas()
    labels = {tuple(r[c] for c in RUN): r["outcome"] for r in masked.collect()}
    early = events[(events.event_seq <= learned.EARLY_EVENTS) & events.line.notna()].copy()
    early["template"] = early["line"].str.replace(r"[0-9]+", "#", regex=True)
    templates = {}
    for r in early.itertuples():
        templates.setdefault((r.workspace_id, r.item_id, r.run_id), set()).add(r.template)
    finished = {k: o in learned.FAILING for k, o in labels.items() if o != "running"}
    n_fail = sum(finished.values())
    n_ok = len(finished) - n_fail
    in_fail, in_ok = {}, {}
    for k, failing in finished.items():
        for t in templates.get(k, ()):
            target = in_fail if failing else in_ok
            target[t] = target.get(t, 0) + 1
    known = set(in_fail) | set(in_ok)
    want = {}
    for k, o in labels.items():
        if o != "running":
            continue
        z = math.log((n_fail + 1) / (n_ok + 1))
        for t in templates.get(k, ()):
            if t in known:
                z += math.log((in_fail.get(t, 0) + 1) / (n_fail + 2)) - math.log((in_ok.get(t, 0) + 1) / (n_ok + 2))
        want[k] = 1 / (1 + math.exp(-z))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
