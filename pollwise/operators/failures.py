"""Why runs failed: the service's reasons, what changed since the last success, and runs whose following broke off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise import ITEM, RUN
from pollwise.functions import bodies
from pollwise.functions.times import utc_day
from pollwise.operators.run_reports import line_template, run_starts
from pollwise.operators.runs import POLL_KEY, RunPlan, sequence_events


def failure_reasons(plan: RunPlan) -> DataFrame:
    """The reasons the service gave for failed runs, with how many runs and items each one hit and when.

    A reason is the ``errorCode`` and ``message`` under ``failureReason`` in the status reply that ended the
    run; what is absent or no string is NULL, and runs without any reason share one row. Reasons are read
    where the polls are scanned, so only they and not the replies are shuffled.
    """
    reason = [bodies.string_field("status_body", f"failureReason.{key}").alias(name) for key, name in (("errorCode", "error_code"), ("message", "message"))]
    ended = plan.flagged.where("is_terminal and status <> 'Completed'").select(*POLL_KEY, *reason).distinct()
    stops = plan.stops.where("not stop_log_error and not stop_status_error and stop_status <> 'Completed'")
    stops = stops.select(*RUN, F.col("stop_poll_seq").alias("poll_seq"), "stop_polled_at")
    per_item = (
        stops.join(ended, POLL_KEY)
        .groupBy("error_code", "message", *ITEM)
        .agg(F.count(F.lit(1)).alias("runs"), F.min("stop_polled_at").alias("first_at"), F.max("stop_polled_at").alias("last_at"))
    )
    return per_item.groupBy("error_code", "message").agg(
        F.sum("runs").alias("n_runs"), F.count(F.lit(1)).alias("n_items"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def last_successes(plan: RunPlan, outcomes: DataFrame) -> DataFrame:
    """For each failed run, the run of its item that last succeeded and started before it (``baseline_run_id``).

    Runs are looked up within their UTC day; one row per item and day carries the latest success of earlier
    days, so a busy item is never sorted in one task. Runs without a start time or a baseline are left out.
    """
    starts = run_starts(plan).where("first_polled_at is not null")
    runs = outcomes.where("outcome <> 'running'").join(starts, RUN)
    start = F.unix_micros("first_polled_at").alias("start")
    runs = runs.select(*RUN, start, utc_day("first_polled_at").alias("day"), (F.col("outcome") == "success").alias("ok"))
    success = F.when(F.col("ok"), F.struct("start", "run_id"))
    earlier = Window.partitionBy(*ITEM, "day").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy(*ITEM, "day").agg(F.max(success).alias("latest"))
    days_before = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*ITEM, "day", F.max("latest").over(days_before).alias("before"))
    found = runs.withColumn("same_day", F.max(success).over(earlier)).where("not ok").join(days, [*ITEM, "day"])
    baseline = F.coalesce("same_day", "before")["run_id"]
    return found.select(*RUN, baseline.alias("baseline_run_id")).where("baseline_run_id is not null")


def failed_run_diff(plan: RunPlan, outcomes: DataFrame) -> DataFrame:
    """The kinds of line each failed run printed that its item's last successful run did not.

    Lines are compared as templates, so lines that differ in numbers alone never appear.
    """
    lines = plan.first_seen.where("line is not null").withColumn("template", line_template("line"))
    templates = lines.groupBy(*RUN, "template").agg(F.count(F.lit(1)).alias("n_lines"), F.min_by("line", F.struct("poll_seq", "pos")).alias("first_line"))
    known = templates.select(*ITEM, F.col("run_id").alias("baseline_run_id"), "template")
    new = templates.join(last_successes(plan, outcomes), RUN).join(known, [*ITEM, "baseline_run_id", "template"], "left_anti")
    return new.select(*RUN, "baseline_run_id", "template", "n_lines", "first_line")


def _broken(plan: RunPlan) -> DataFrame:
    """Runs whose following ended at a failed fetch, with the poll that reported how they really ended."""
    ends = plan.facts.groupBy(*RUN).agg(F.min_by(F.struct("poll_seq", "status"), F.when(F.col("is_terminal"), F.col("poll_seq"))).alias("final"))
    broken = plan.stops.where("stop_log_error or stop_status_error").select(*RUN)
    return broken.join(ends, RUN).select(*RUN, F.col("final.status").alias("terminal_status"), F.col("final.poll_seq").alias("final_poll_seq"))


def recovered_lines(plan: RunPlan) -> DataFrame:
    """Lines missed because following broke off, each once per run, numbered in the order first polled.

    A line was emitted exactly when it was first polled up to the stop, so the missed ones are those first
    polled after it, up to the poll with the run's real end.
    """
    late = plan.first_all.where("(stop_log_error or stop_status_error) and poll_seq > stop_poll_seq")
    missed = late.select(*RUN, "line", "poll_seq", "pos").join(_broken(plan), RUN).where("final_poll_seq is null or poll_seq <= final_poll_seq")
    return sequence_events(missed.select(*RUN, "poll_seq", "pos", "line")).withColumnRenamed("event_seq", "line_no")


def recover_broken_follows(plan: RunPlan, recovered: DataFrame) -> DataFrame:
    """Resume every run that broke off at a failed fetch: how it really ended, and how many lines were missed.

    ``recovered`` are the plan's ``recovered_lines``, for example as written to a table.
    """
    runs = _broken(plan)
    upto = plan.facts.join(runs.select(*RUN, "final_poll_seq"), RUN).where("final_poll_seq is null or poll_seq <= final_poll_seq")
    failed = upto.groupBy(*RUN).agg(F.count_if(F.col("log_error") | F.col("status_error")).alias("n_failed_polls"))
    lines = recovered.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_recovered_lines"))
    outcome = F.when(F.col("final_poll_seq").isNull(), "running").when(F.col("terminal_status") == "Completed", "success").otherwise("failed")
    return (
        runs.join(failed, RUN)
        .join(lines, RUN, "left")
        .select(*RUN, outcome.alias("outcome"), "terminal_status", "final_poll_seq", "n_failed_polls", F.coalesce("n_recovered_lines", F.lit(0)).alias("n_recovered_lines"))
    )
