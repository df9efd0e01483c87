"""The whole run-monitoring job.

1. Validate submissions; accepted and rejected ones are kept apart.
2. Land the distinct polls in bronze.
3. Derive the run events from bronze and publish them to silver.
4. Publish one ledger row per run to gold: outcome, terminal status, stop
   poll, number of log events and whether an accepted submission names it.

Every write overwrites its table as a whole, so running the job again on
the same input leaves each layer unchanged.  Later steps read what earlier
steps wrote, so the de-duplication and the line explosion run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.operators import submissions as subs
from pollwise.operators.runs import RunPlan
from pollwise.plans.landing import split_landed
from pollwise.sources import lakehouse

LEDGER_COLUMNS = [*RUN, "outcome", "terminal_status", "stop_poll_seq", "n_lines", "submitted"]


def run_ledger_rows(outcomes: DataFrame, events: DataFrame, validated: DataFrame) -> DataFrame:
    """One row per run of ``outcomes`` with its log event count and whether
    an accepted submission names it."""
    n_lines = events.where("kind = 'log'").groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_lines"))
    named = subs.accepted_submissions(validated).select(*RUN).distinct().withColumn("_named", F.lit(True))
    return (
        outcomes.join(n_lines, RUN, "left")
        .join(named, RUN, "left")
        .select(
            *RUN,
            "outcome",
            "terminal_status",
            "stop_poll_seq",
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.col("_named"), F.lit(False)).alias("submitted"),
        )
    )


def run_monitor(spark: SparkSession, submissions: DataFrame, polls: DataFrame, root: str) -> DataFrame:
    """Run the monitoring job with outputs under ``root``; return the gold ledger."""
    validated = subs.validate_submissions(submissions)
    lakehouse.publish(spark, validated.where("accepted"), lakehouse.BRONZE, "accepted_submissions", root)
    lakehouse.publish(spark, validated.where("NOT accepted"), lakehouse.BRONZE, "rejected_submissions", root)
    accepted = spark.table(f"{lakehouse.BRONZE}.accepted_submissions")

    good, bad = split_landed(polls)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/polls")
    bronze = lakehouse.publish(spark, good, lakehouse.BRONZE, "polls", root)

    plan = RunPlan(bronze, distinct=True)
    events = lakehouse.publish(spark, plan.events(), lakehouse.SILVER, "run_events", root)
    ledger = run_ledger_rows(plan.outcomes(), events, accepted)
    return lakehouse.publish(spark, ledger, lakehouse.GOLD, "run_ledger", root)
