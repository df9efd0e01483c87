"""Scores learned from finished runs: failure risk and rare lines.

Both work on line templates (digits folded, see ``line_template``) so that
lines differing only in ids, counts or times share their statistics.  All
statistics are Spark aggregates; the model is a table of per-template
weights, joined to the runs to score (never collected to the driver).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise import ITEM, RUN
from pollwise.functions.times import utc_day
from pollwise.operators.run_reports import line_template, run_starts
from pollwise.operators.runs import RunPlan

# How many of a run's first log events describe its start.
EARLY_EVENTS = 20
FAILING = ["failed", "error"]


def early_templates(plan: RunPlan, k: int = EARLY_EVENTS) -> DataFrame:
    """Distinct templates among each run's first ``k`` log events."""
    place = F.row_number().over(Window.partitionBy(*RUN).orderBy("poll_seq", "pos", "line"))
    early = plan.first_seen.withColumn("_place", place).where(F.col("_place") <= k).where(F.col("line").isNotNull())
    return early.select(*RUN, line_template("line").alias("template")).distinct()


def template_weights(early: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes weights per template, learned from finished runs.

    A template's weight is the log ratio of how often it appears early in
    failing runs versus successful runs (add-one smoothed); the prior is the
    log ratio of failing to successful runs.  Returns ``(weights, prior)``.
    """
    finished = outcomes.where("outcome <> 'running'").select(
        *RUN, F.col("outcome").isin(FAILING).cast("int").alias("failing")
    )
    totals = finished.agg(F.sum("failing").alias("n_fail"), F.count(F.lit(1)).alias("n")).first()
    n_fail = int(totals["n_fail"] or 0)
    n_ok = int(totals["n"] or 0) - n_fail
    prior = math.log((n_fail + 1) / (n_ok + 1))
    counts = (
        early.join(finished, RUN)
        .groupBy("template")
        .agg(F.sum("failing").alias("in_fail"), F.count(F.lit(1)).alias("in_all"))
    )
    weights = counts.select(
        "template",
        "in_fail",
        (F.col("in_all") - F.col("in_fail")).alias("in_ok"),
        (
            F.log((F.col("in_fail") + 1) / F.lit(n_fail + 2))
            - F.log((F.col("in_all") - F.col("in_fail") + 1) / F.lit(n_ok + 2))
        ).alias("weight"),
    )
    return weights, prior


def failure_risk_scores(plan: RunPlan, outcomes: DataFrame, k: int = EARLY_EVENTS) -> DataFrame:
    """Per run still in progress, the estimated chance that it fails.

    ``risk`` is the logistic of the prior plus the weights of the templates
    in its first ``k`` log events; ``strongest_template`` is the known
    template pointing most towards failure.
    """
    early = early_templates(plan, k)
    weights, prior = template_weights(early, outcomes)
    running = outcomes.where("outcome = 'running'").select(*RUN)
    scored = (
        early.join(running, RUN)
        .join(weights.select("template", "weight"), "template", "left")
        .groupBy(*RUN)
        .agg(
            F.count(F.lit(1)).alias("n_early_templates"),
            F.count("weight").alias("n_known_templates"),
            F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).alias("_evidence"),
            F.max_by("template", F.coalesce(F.col("weight"), F.lit(float("-inf")))).alias("strongest_template"),
        )
    )
    return running.join(scored, RUN, "left").select(
        *RUN,
        F.coalesce(F.col("n_early_templates"), F.lit(0)).cast("bigint").alias("n_early_templates"),
        F.coalesce(F.col("n_known_templates"), F.lit(0)).cast("bigint").alias("n_known_templates"),
        (1 / (1 + F.exp(-(F.lit(prior) + F.coalesce(F.col("_evidence"), F.lit(0.0)))))).alias("risk"),
        F.when(F.col("n_known_templates") > 0, F.col("strongest_template")).alias("strongest_template"),
    )


# A line is rare when its item has at least MIN_PRIOR_RUNS earlier runs and
# at most RARE_SHARE of them printed its template.
MIN_PRIOR_RUNS = 5
RARE_SHARE = 0.02


def earlier_counts(rows: DataFrame, group: list[str]) -> DataFrame:
    """For each row (one per run within ``group``), how many runs of the same
    group started strictly earlier (ties broken by ``run_id``).

    Counting is split by UTC day: per group, days are summed with a window
    over at most one row per day, and only runs of the same group and day
    are ranked together, so a hot group never sorts all its runs in one task.
    """
    day = utc_day("start")
    daily = rows.groupBy(*group, day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before_day = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(*group, "_day", F.coalesce(F.sum("_n").over(before_day), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*group, "_day").orderBy("start", "run_id")
    return (
        rows.withColumn("_day", day)
        .withColumn("_r", F.row_number().over(within))
        .join(offsets, [*group, "_day"])
        .withColumn("n_earlier", (F.col("_base") + F.col("_r") - 1).cast("bigint"))
        .drop("_day", "_r", "_base")
    )


def rare_line_anomalies(
    plan: RunPlan, min_prior_runs: int = MIN_PRIOR_RUNS, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Lines of a run whose template few of its item's earlier runs printed.

    Runs of an item are ordered by start (first poll time, ties by run id).
    For each run and template of its first-seen lines, ``prior_runs`` is the
    number of earlier runs of the item and ``prior_with_template`` how many
    of them printed that template.
    """
    starts = run_starts(plan).where(F.col("first_polled_at").isNotNull()).select(
        *RUN, F.col("first_polled_at").alias("start")
    )
    lines = plan.first_seen.where(F.col("line").isNotNull()).select(*RUN, "line", line_template("line").alias("template"))
    per_run = earlier_counts(starts, ITEM).withColumnRenamed("n_earlier", "prior_runs")
    templates = lines.select(*RUN, "template").distinct().join(starts, RUN)
    per_template = earlier_counts(templates, [*ITEM, "template"]).withColumnRenamed("n_earlier", "prior_with_template")
    flagged = (
        per_template.join(per_run.select(*RUN, "prior_runs"), RUN)
        .where(
            (F.col("prior_runs") >= min_prior_runs)
            & (F.col("prior_with_template") <= F.lit(rare_share) * F.col("prior_runs"))
        )
        .select(*RUN, "template", "prior_runs", "prior_with_template")
    )
    return lines.join(flagged, [*RUN, "template"]).select(
        *RUN,
        "line",
        "template",
        "prior_runs",
        "prior_with_template",
        (F.col("prior_with_template") / F.col("prior_runs")).alias("share"),
    )
