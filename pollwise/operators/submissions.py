"""Job submissions: accepted run ids, poll addresses and links to followed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise import ITEM, RUN
from pollwise.functions import bodies
from pollwise.functions.times import seconds_between, utc_day
from pollwise.operators.run_reports import outcome_counts
from pollwise.operators.runs import RunPlan

SUBMISSION_COLUMNS = ["submission_id", "workspace_id", "item_id", "job_type", "submitted_at", "run_id", "accepted"]


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission with the run id from its reply and whether it
    was accepted (a run id that is present and not empty)."""
    run_id = F.when(bodies.has_key("response_body", "id"), bodies.json_text_field("response_body", "id"))
    return (
        submissions.dropDuplicates(["submission_id"])
        .withColumn("run_id", run_id)
        .withColumn("accepted", F.coalesce(F.col("run_id") != "", F.lit(False)))
        .select(*SUBMISSION_COLUMNS)
    )


def accepted_submissions(validated: DataFrame) -> DataFrame:
    return validated.where("accepted")


def run_endpoints(runs: DataFrame, base_url: str) -> DataFrame:
    """Add the log and status addresses of each run; values are inserted as is."""
    prefix = F.concat(
        F.lit(base_url), F.lit("/v1/workspaces/"), F.col("workspace_id"), F.lit("/items/"), F.col("item_id"), F.lit("/jobs/")
    )
    return runs.withColumn("log_url", F.concat(prefix, F.col("run_id"), F.lit("/getLog"))).withColumn(
        "status_url", F.concat(prefix, F.lit("instances/"), F.col("run_id"))
    )


def submission_endpoints(validated: DataFrame, base_url: str) -> DataFrame:
    """For each accepted submission, the addresses whatever lands polls must call."""
    return run_endpoints(accepted_submissions(validated), base_url).select(
        "submission_id", *RUN, "log_url", "status_url"
    )


def run_ledger(validated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every accepted submission with the outcome of the run it started, if followed."""
    return (
        accepted_submissions(validated)
        .join(outcomes.select(*RUN, "outcome", "n_polls"), RUN, "left")
        .select(
            "submission_id",
            *RUN,
            "submitted_at",
            "outcome",
            F.coalesce(F.col("n_polls"), F.lit(0)).cast("bigint").alias("n_polls"),
            "job_type",
        )
    )


def unmonitored_submissions(validated: DataFrame, polls: DataFrame) -> DataFrame:
    """Accepted submissions whose run has no landed poll."""
    return (
        accepted_submissions(validated)
        .join(polls.select(*RUN), RUN, "left_anti")
        .select("submission_id", *RUN, "submitted_at")
    )


def orphan_polls(plan: RunPlan, validated: DataFrame) -> DataFrame:
    """Runs polled although no accepted submission names them."""
    runs = plan.facts.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_polls"), F.min("polled_at").alias("first_polled_at")
    )
    return runs.join(accepted_submissions(validated).select(*RUN), RUN, "left_anti")


def submission_wait_times(plan: RunPlan, validated: DataFrame) -> DataFrame:
    """Seconds from submission to the run's first poll and to its first
    poll reporting that the service started it."""
    started = F.col("status").isin(bodies.STARTED_STATUSES)
    runs = plan.facts.groupBy(*RUN).agg(
        F.min("polled_at").alias("first_polled_at"),
        F.min_by(F.col("polled_at"), F.when(started, F.col("poll_seq"))).alias("started_at"),
        F.count_if(started).alias("_n_started"),
    )
    return accepted_submissions(validated).join(runs, RUN).select(
        "submission_id",
        *RUN,
        seconds_between("submitted_at", "first_polled_at").alias("first_poll_s"),
        F.when(F.col("_n_started") > 0, seconds_between("submitted_at", "started_at")).alias("start_s"),
    )


def job_type_outcomes(ledger: DataFrame) -> DataFrame:
    """How followed runs ended, per submitted job type (exact text, NULL its own group)."""
    return outcome_counts(ledger.where(F.col("outcome").isNotNull()), ["job_type"])


def resubmit_after_failure(validated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each followed run that failed, the next accepted submission of its item.

    Within an item, submissions are ordered by ``(submitted_at,
    submission_id)``.  The next submission strictly later in time is found
    per UTC day: a descending running minimum within the day, else the first
    submission of the nearest later day (a window over one row per day), so
    no pairs are formed and a busy item never sorts all its submissions in
    one task.
    """
    accepted = accepted_submissions(validated).select("submission_id", *RUN, "submitted_at")
    bad = outcomes.where(F.col("outcome").isin("failed", "error")).select(*RUN, "outcome")
    failing = (
        accepted.join(bad, RUN)
        .groupBy(*RUN, "outcome")
        .agg(F.min("submitted_at").alias("submitted_at"))
    )
    # For every distinct submission time of an item, the earliest accepted
    # submission at that time.
    at_time = accepted.groupBy(*ITEM, "submitted_at").agg(
        F.min(F.struct("submission_id", "run_id")).alias("first_at")
    ).withColumn("_day", utc_day("submitted_at"))
    entry = F.struct(F.col("submitted_at").alias("t"), F.col("first_at").alias("s"))
    later_in_day = Window.partitionBy(*ITEM, "_day").orderBy(F.col("submitted_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = at_time.groupBy(*ITEM, "_day").agg(F.min(entry).alias("_first"))
    later_day = Window.partitionBy(*ITEM).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    day_next = days.select(*ITEM, "_day", F.min("_first").over(later_day).alias("_next_day"))
    nxt = (
        at_time.withColumn("_in_day", F.min(entry).over(later_in_day))
        .join(day_next, [*ITEM, "_day"])
        .select(*ITEM, "submitted_at", F.coalesce("_in_day", "_next_day").alias("next"))
    )
    return failing.join(nxt, [*ITEM, "submitted_at"], "left").select(
        *RUN,
        "outcome",
        "submitted_at",
        F.col("next.s.run_id").alias("next_run_id"),
        F.col("next.t").alias("next_submitted_at"),
        seconds_between("submitted_at", F.col("next.t")).alias("wait_s"),
    )


def due_polls(validated: DataFrame, plan: RunPlan, base_url: str, interval_seconds: int = 10) -> DataFrame:
    """The polling loop's work list: every accepted run that has not stopped, and its next poll.

    A run is due one interval after its latest poll, or when it was submitted if it has none yet. Runs that
    stopped are never listed again.
    """
    runs = accepted_submissions(validated).groupBy(*RUN).agg(F.min("submitted_at").alias("submitted_at"))
    polled = plan.facts.groupBy(*RUN).agg(F.max("poll_seq").alias("last_seq"), F.max("polled_at").alias("last_at"), F.max("stops").alias("stopped"))
    due = runs.join(polled, RUN, "left").where("not coalesce(stopped, false)")
    after = F.timestamp_micros(F.unix_micros("last_at") + F.lit(interval_seconds * 1_000_000))
    listed = due.select(*RUN, (F.coalesce("last_seq", F.lit(0)) + 1).alias("next_poll_seq"), F.coalesce(after, "submitted_at").alias("due_at"))
    return run_endpoints(listed, base_url)
