"""Events emitted by live log followers, read the way the completion handler does.

An event body is ``{"log": line}`` or ``{"status": s}``.  Labels are decided
by key presence, in this order: empty (NULL or ``{}``), log, success (status
exactly ``Completed``) or failed (any other status, null included), other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.functions import bodies

def event_label(body: str = "body") -> F.Column:
    """The completion handler's reading of one event body."""
    return (
        F.when(F.col(body).isNull() | (bodies.is_object(body) & (F.size(F.json_object_keys(body)) == 0)), "empty")
        .when(bodies.has_key(body, "log"), "log")
        .when(bodies.has_key(body, "status") & (bodies.string_field(body, "status") == "Completed"), "success")
        .when(bodies.has_key(body, "status"), "failed")
        .otherwise("other")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def label_events(events: DataFrame) -> DataFrame:
    """Add ``label``, ``line`` and ``status`` to each event row."""
    return (
        events.withColumn("label", event_label())
        .withColumn("line", F.when(F.col("label") == "log", bodies.json_text_field("body", "log")))
        .withColumn(
            "status",
            F.when(F.col("label").isin("success", "failed"), bodies.json_text_field("body", "status")),
        )
    )


def classify_events(events: DataFrame) -> DataFrame:
    """One labelled row per distinct event."""
    return label_events(distinct_events(events)).select("event_id", *RUN, "label", "line", "status")


def decide_runs(classified: DataFrame) -> DataFrame:
    """Per run, the first event (by ``emitted_at``, then ``event_id``) that is
    not a log event decides the result; log events before it are counted.

    Only one small row per run carries the deciding position, so the log
    events are counted with plain aggregates after one join.
    """
    order = F.struct("emitted_at", "event_id")
    deciding = (
        classified.where(F.col("label") != "log")
        .groupBy(*RUN)
        .agg(F.min_by(F.struct(order.alias("o"), F.col("label"), F.col("event_id")), order).alias("d"))
        .select(*RUN, F.col("d.o").alias("_o"), F.col("d.label").alias("_label"), F.col("d.event_id").alias("decided_event_id"))
    )
    runs = classified.select(*RUN).distinct()
    logs = (
        classified.where(F.col("label") == "log")
        .join(deciding.select(*RUN, "_o"), RUN, "left")
        .where(F.col("_o").isNull() | (order < F.col("_o")))
    )
    n_logs = logs.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_log_events"))
    n_lines = logs.select(*RUN, "line").distinct().groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_lines"))
    outcome = (
        F.when(F.col("_label").isNull(), "running")
        .when(F.col("_label") == "empty", "error")
        .otherwise(F.col("_label"))
    )
    return (
        runs.join(deciding, RUN, "left")
        .join(n_logs, RUN, "left")
        .join(n_lines, RUN, "left")
        .select(
            *RUN,
            outcome.alias("outcome"),
            "decided_event_id",
            F.coalesce(F.col("n_log_events"), F.lit(0)).alias("n_log_events"),
            F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
        )
    )


def trigger_event_handling(events: DataFrame) -> DataFrame:
    """Each followed run's result from its events in emission order."""
    labelled = label_events(distinct_events(events)).select("event_id", *RUN, "emitted_at", "label", "line")
    return decide_runs(labelled)


def handled_event_records(events: DataFrame) -> DataFrame:
    """One log record per handled event: a run's events up to the one that decides its result."""
    labelled = label_events(distinct_events(events)).select("event_id", *RUN, "emitted_at", "label", "line", "status")
    order = F.struct("emitted_at", "event_id")
    ends = labelled.where("label <> 'log'").groupBy(*RUN).agg(F.min(order).alias("_end"))
    handled = labelled.join(ends, RUN, "left").where(F.col("_end").isNull() | (order <= F.col("_end")))
    return render_messages(event_details(handled))


def event_redelivery_report(events: DataFrame) -> DataFrame:
    """Per followed run: landed copies of events and log lines re-sent under
    new event ids (a line equal to an earlier log event's line).

    A run's re-sent count is its log events minus its distinct log lines:
    every distinct line has exactly one earliest event, and each later event
    with that line is a re-send.
    """
    rows = events.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_rows"))
    labelled = classify_events(events)
    n_events = labelled.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("label") == "log").alias("_n_logs")
    )
    n_lines = (
        labelled.where(F.col("label") == "log")
        .select(*RUN, "line")
        .distinct()
        .groupBy(*RUN)
        .agg(F.count(F.lit(1)).alias("_n_lines"))
    )
    return (
        rows.join(n_events, RUN)
        .join(n_lines, RUN, "left")
        .select(
            *RUN,
            "n_rows",
            "n_events",
            (F.col("n_rows") - F.col("n_events")).alias("n_copies"),
            (F.col("_n_logs") - F.coalesce(F.col("_n_lines"), F.lit(0))).alias("n_resent"),
        )
    )


# Log levels of the records the job operator writes.
INFO = 20
ERROR = 40


def render_messages(records: DataFrame) -> DataFrame:
    """Turn ``(source, source_id, kind, detail)`` rows into leveled records.

    ``kind`` is ``submitted`` or ``rejected`` for a submission, an event label,
    or ``step_failed`` for a setup step.  ``detail`` is the run id, log line,
    status or the step's error.  ``other`` events produce no record.
    """
    level = (
        F.when(F.col("kind").isin("submitted", "log", "success"), F.lit(INFO))
        .when(F.col("kind").isin("rejected", "failed", "empty", "step_failed"), F.lit(ERROR))
    )
    detail = F.coalesce(F.col("detail"), F.lit("none"))
    message = (
        F.when(F.col("kind") == "log", F.col("detail"))
        .when(F.col("kind") == "submitted", F.concat(F.lit("The service accepted the job as run "), detail))
        .when(F.col("kind") == "rejected", F.lit("Job submission returned no run id"))
        .when(F.col("kind") == "success", F.lit("The run has finished without errors"))
        .when(F.col("kind") == "failed", F.concat(F.lit("Job run did not succeed; status "), detail))
        .when(F.col("kind") == "empty", F.lit("Job run ended without an event"))
        .when(F.col("kind") == "step_failed", F.concat(F.lit("A setup step failed: "), detail))
    )
    return records.where(F.col("kind") != "other").select(
        "source", "source_id", "kind", level.cast("int").alias("level_no"), message.alias("message")
    )


def event_details(classified: DataFrame) -> DataFrame:
    """Labelled follower events as rows for ``render_messages``."""
    return classified.select(
        F.lit("event").alias("source"),
        F.col("event_id").alias("source_id"),
        F.col("label").alias("kind"),
        F.when(F.col("label") == "log", F.col("line")).otherwise(F.col("status")).alias("detail"),
    )


def render_run_messages(validated: DataFrame, classified: DataFrame) -> DataFrame:
    """Leveled log records for submissions and follower events."""
    subs = validated.select(
        F.lit("submission").alias("source"),
        F.col("submission_id").alias("source_id"),
        F.when(F.col("accepted"), "submitted").otherwise("rejected").alias("kind"),
        F.col("run_id").alias("detail"),
    )
    return render_messages(subs.unionByName(event_details(classified)))
