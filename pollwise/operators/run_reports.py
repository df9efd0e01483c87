"""Reports over job runs, built on the shared ``RunPlan`` of a polls table.

Each function takes a ``RunPlan`` (or its frames) and returns one report.
Per-run work happens on narrow rows (keys, flags and times), never on log
bodies; ranking reports reduce with partial aggregates before any top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise import ITEM, RUN
from pollwise.functions import bodies
from pollwise.functions.times import seconds_between, utc_day
from pollwise.operators import scans
from pollwise.operators.runs import POLL_KEY, RunPlan, at_or_before_stop, snapshot_lines, usable_snapshots, with_stop

LATE_AFTER_MINUTES = 10


def poll_quality_report(polls: DataFrame, plan: RunPlan) -> DataFrame:
    """Per run: rows landed, distinct polls, copies, lost polls, fetch errors
    and polls that landed more than ten minutes after they were made."""
    rows = polls.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_rows"))
    late = F.col("polled_at").isNotNull() & (
        F.col("ingested_at") > F.col("polled_at") + F.expr(f"INTERVAL {LATE_AFTER_MINUTES} MINUTES")
    )
    per_run = plan.facts.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.max("poll_seq").alias("max_seq"),
        F.count_if("log_error").alias("n_log_errors"),
        F.count_if("status_error").alias("n_status_errors"),
        F.count_if(late).alias("n_late"),
    )
    return rows.join(per_run, RUN).select(
        *RUN,
        "n_rows",
        "n_polls",
        (F.col("n_rows") - F.col("n_polls")).alias("n_copies"),
        (F.col("max_seq") - F.col("n_polls")).alias("n_missing"),
        "n_log_errors",
        "n_status_errors",
        "n_late",
    )


def late_polls(plan: RunPlan) -> DataFrame:
    """Polls that landed after a later poll of the same run had already landed."""
    facts = plan.facts.select(*POLL_KEY, "polled_at", "ingested_at")
    return (
        scans.later_min(facts, RUN, "poll_seq", "ingested_at", "_later_min")
        .where(F.col("_later_min") < F.col("ingested_at"))
        .select(
            *POLL_KEY,
            "polled_at",
            "ingested_at",
            seconds_between("polled_at", "ingested_at").alias("delay_s"),
        )
    )


def polls_after_terminal(plan: RunPlan) -> DataFrame:
    """For stopped runs, polls made after the stop and lines that first appeared only then."""
    after = (
        plan.facts.join(plan.stops.select(*RUN, "stop_poll_seq"), RUN)
        .groupBy(*RUN, "stop_poll_seq")
        .agg(F.count_if(F.col("poll_seq") > F.col("stop_poll_seq")).alias("n_polls_after"))
    )
    lost = (
        plan.first_all.where(F.col("stop_poll_seq").isNotNull() & (F.col("poll_seq") > F.col("stop_poll_seq")))
        .groupBy(*RUN)
        .agg(F.count(F.lit(1)).alias("n_lines_lost"))
    )
    return after.join(lost, RUN, "left").select(
        *RUN,
        "stop_poll_seq",
        "n_polls_after",
        F.coalesce(F.col("n_lines_lost"), F.lit(0)).alias("n_lines_lost"),
    )


def snapshot_overlap(plan: RunPlan) -> DataFrame:
    """Line rows fetched per distinct line kept, for runs with any kept line row."""
    fetched = (
        plan.kept_facts().groupBy(*RUN).agg(F.sum("n_values").alias("n_line_rows")).where("n_line_rows > 0")
    )
    return fetched.join(plan.line_counts(), RUN).select(
        *RUN,
        F.col("n_line_rows").cast("bigint"),
        F.col("n_lines").alias("n_distinct_lines"),
        (F.col("n_line_rows") / F.col("n_lines")).alias("overlap"),
    )


def run_starts(plan: RunPlan, kept_only: bool = False) -> DataFrame:
    """Per run, the smallest and largest non-NULL ``polled_at`` of its polls."""
    facts = plan.kept_facts() if kept_only else plan.facts
    return facts.groupBy(*RUN).agg(
        F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at")
    )


def run_durations(plan: RunPlan, outcomes: DataFrame) -> DataFrame:
    """Observed duration of each stopped run, from its first kept poll to its stop poll."""
    stopped = outcomes.where("outcome <> 'running'").select(*RUN, "outcome")
    return (
        stopped.join(run_starts(plan, kept_only=True), RUN)
        .join(plan.stops.select(*RUN, "stop_polled_at"), RUN)
        .select(
            *RUN,
            "outcome",
            "first_polled_at",
            "stop_polled_at",
            seconds_between("first_polled_at", "stop_polled_at").alias("duration_s"),
        )
    )


def outcome_counts(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Runs per ``keys``, in total and by outcome."""
    return outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("outcome") == "success").alias("n_success"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
        F.count_if(F.col("outcome") == "error").alias("n_error"),
        F.count_if(F.col("outcome") == "running").alias("n_running"),
    )


def item_run_stats(outcomes: DataFrame) -> DataFrame:
    """Per item, how its runs ended and the share of finished runs that succeeded."""
    decided = F.col("n_success") + F.col("n_failed")
    return outcome_counts(outcomes, ITEM).withColumn(
        "success_rate", F.when(decided > 0, F.col("n_success") / decided)
    )


def workspace_daily_outcomes(plan: RunPlan, outcomes: DataFrame) -> DataFrame:
    """Runs per workspace, UTC start day and outcome."""
    starts = run_starts(plan).where(F.col("first_polled_at").isNotNull())
    return (
        outcomes.join(starts, RUN)
        .groupBy("workspace_id", utc_day("first_polled_at").alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_runs"))
    )


def poll_error_rates(plan: RunPlan) -> DataFrame:
    """Daily share of distinct polls whose log or status fetch failed."""
    daily = (
        plan.facts.where(F.col("polled_at").isNotNull())
        .groupBy(utc_day("polled_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.count_if("log_error").alias("n_log_errors"),
            F.count_if("status_error").alias("n_status_errors"),
        )
    )
    read = F.col("n_polls") - F.col("n_log_errors")
    return daily.select(
        "day",
        "n_polls",
        "n_log_errors",
        "n_status_errors",
        (F.col("n_log_errors") / F.col("n_polls")).alias("log_error_rate"),
        F.when(read > 0, F.col("n_status_errors") / read).alias("status_error_rate"),
    )


def status_timeline(plan: RunPlan) -> DataFrame:
    """Each run's status history as segments of consecutive polls with equal status."""
    reported = plan.facts.where(F.col("status").isNotNull()).select(*POLL_KEY, "status", "polled_at")
    changes = scans.previous(reported, RUN, "poll_seq", ["status"]).withColumn(
        "_new", F.coalesce(F.col("prev_status") != F.col("status"), F.lit(True)).cast("int")
    )
    marked = scans.running_sum(changes, RUN, "poll_seq", "_new", "segment")
    return marked.groupBy(*RUN, "segment").agg(
        F.first("status").alias("status"),
        F.min("poll_seq").alias("first_poll_seq"),
        F.max("poll_seq").alias("last_poll_seq"),
        F.count(F.lit(1)).alias("n_polls"),
        F.min_by("polled_at", "poll_seq").alias("started_at"),
        F.max_by("polled_at", "poll_seq").alias("ended_at"),
    ).select(
        *RUN,
        F.col("segment").cast("int"),
        "status",
        "first_poll_seq",
        "last_poll_seq",
        "n_polls",
        "started_at",
        "ended_at",
    )


def last_polls(plan: RunPlan) -> DataFrame:
    """Per run, its last poll number, last poll time and the status of its last poll."""
    return plan.facts.groupBy(*RUN).agg(
        F.max("poll_seq").alias("last_poll_seq"),
        F.max("polled_at").alias("last_polled_at"),
        F.max_by("status", "poll_seq").alias("last_status"),
    )


def stuck_runs(plan: RunPlan, outcomes: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    """Runs that never stopped and have been quiet for ``idle_seconds`` before
    the latest poll time in the data (runs with no poll time included)."""
    end = plan.facts.select(F.max("polled_at")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(end) - F.lit(idle_seconds * 1_000_000))
    running = outcomes.where("outcome = 'running'").select(*RUN)
    return (
        running.join(last_polls(plan), RUN)
        .where(F.col("last_polled_at").isNull() | (F.col("last_polled_at") <= cutoff))
        .select(*RUN, "last_poll_seq", "last_polled_at", "last_status")
    )


def ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows of ``df`` by ``order`` with ``rank`` 1, 2, 3...

    The top-k is taken with a distributed ``TakeOrderedAndProject`` first, so
    only ``limit`` rows reach the single-partition numbering.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def frequent_log_lines(plan: RunPlan, limit: int = 50) -> DataFrame:
    """The lines that the most runs emitted, ties by line in binary order."""
    counts = plan.first_seen.where(F.col("line").isNotNull()).groupBy("line").agg(
        F.count(F.lit(1)).alias("n_runs")
    )
    return ranked(counts, [F.col("n_runs").desc(), F.col("line").asc()], limit).select("rank", "line", "n_runs")


def top_noisy_items(plan: RunPlan, limit: int = 10) -> DataFrame:
    """The items whose runs emitted the most distinct lines."""
    runs = plan.facts.select(*RUN).distinct().groupBy(*ITEM).agg(F.count(F.lit(1)).alias("n_runs"))
    lines = plan.line_counts().groupBy(*ITEM).agg(F.sum("n_lines").alias("n_lines"))
    items = runs.join(lines, ITEM, "left").select(
        *ITEM, "n_runs", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )
    order = [F.col("n_lines").desc(), F.col("workspace_id").asc(), F.col("item_id").asc()]
    return ranked(items, order, limit).select("rank", *ITEM, "n_runs", "n_lines")


def workspace_concurrency(plan: RunPlan) -> DataFrame:
    """Peak number of runs a workspace had in flight at one instant.

    A sweep line: each run contributes +1 at its first and -1 at its last
    kept poll time.  Starts sort before ends at the same instant, since both
    ends of an interval are included.  The sweep is split by UTC day: each
    day's points are summed within the day and shifted by the net count of
    all earlier days (a window over one row per day), so a busy workspace
    never sorts all of its points in one task.
    """
    spans = run_starts(plan, kept_only=True).where(F.col("first_polled_at").isNotNull())
    points = (
        spans.select(
            "workspace_id",
            F.explode(
                F.array(
                    F.struct(F.col("first_polled_at").alias("t"), F.lit(0).alias("k"), F.lit(1).alias("d")),
                    F.struct(F.col("last_polled_at").alias("t"), F.lit(1).alias("k"), F.lit(-1).alias("d")),
                )
            ).alias("p"),
        )
        .select("workspace_id", "p.*")
        .groupBy("workspace_id", "t", "k")
        .agg(F.sum("d").alias("d"))
        .withColumn("day", utc_day("t"))
    )
    daily = points.groupBy("workspace_id", "day").agg(F.sum("d").alias("_net"))
    earlier = Window.partitionBy("workspace_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select("workspace_id", "day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("workspace_id", "day").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        points.withColumn("_in_day", F.sum("d").over(within))
        .join(offsets, ["workspace_id", "day"])
        .withColumn("n", F.col("_base") + F.col("_in_day"))
        .where("k = 0")
    )
    return running.groupBy("workspace_id").agg(
        F.max("n").cast("bigint").alias("peak_runs"),
        F.min_by("t", F.struct(-F.col("n"), F.col("t"))).alias("peak_at"),
    )


def item_failure_streaks(plan: RunPlan, outcomes: DataFrame) -> DataFrame:
    """Per item, the failing streak at the end of its finished runs and its longest streak."""
    starts = run_starts(plan).where(F.col("first_polled_at").isNotNull())
    finished = (
        outcomes.where("outcome <> 'running'")
        .join(starts, RUN)
        .select(*RUN, F.col("first_polled_at").alias("start"), F.col("outcome").isin("failed", "error").alias("failing"))
    )
    # Each success opens a new block; failing runs after it belong to that
    # block.  A run's block is the number of successes up to it, counted per
    # UTC day and shifted by the successes of earlier days, so a busy item
    # never sorts all of its runs in one task.
    ok = (~F.col("failing")).cast("int")
    dated = finished.withColumn("_day", utc_day("start"))
    daily = dated.groupBy(*ITEM, "_day").agg(F.sum(ok).alias("_ok"))
    earlier = Window.partitionBy(*ITEM).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(*ITEM, "_day", F.coalesce(F.sum("_ok").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*ITEM, "_day").orderBy("start", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (
        dated.withColumn("_in_day", F.sum(ok).over(within))
        .join(offsets, [*ITEM, "_day"])
        .withColumn("_block", F.col("_base") + F.col("_in_day"))
    )
    per_block = blocks.groupBy(*ITEM, "_block").agg(F.count_if("failing").alias("_fails"))
    longest = per_block.groupBy(*ITEM).agg(
        F.max("_fails").alias("longest_streak"), F.max_by("_fails", "_block").alias("current_streak")
    )
    per_item = finished.groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("n_finished"),
        F.max(F.when(~F.col("failing"), F.col("start"))).alias("last_success_at"),
    )
    return per_item.join(longest, ITEM).select(
        *ITEM,
        "n_finished",
        F.col("current_streak").cast("bigint"),
        F.col("longest_streak").cast("bigint"),
        "last_success_at",
    )


def repeated_lines_in_snapshot(plan: RunPlan) -> DataFrame:
    """Lines held at two or more positions of one kept poll's snapshot.

    Only snapshots that hold some line twice go on from the scan. Their lines are counted before the stop is
    looked up, so that join takes the few repeated lines alone.
    """
    values = bodies.log_values("log_body")
    repeating = plan.flagged.where(F.size(F.array_distinct(values)) < F.size(values))
    repeated = (
        snapshot_lines(usable_snapshots(repeating))
        .groupBy(*POLL_KEY, "line")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n >= 2")
    )
    per_poll = with_stop(repeated, plan.stops).where(at_or_before_stop())
    return per_poll.groupBy(*RUN, "line").agg(
        F.max("_n").alias("max_repeat"), F.count(F.lit(1)).alias("n_polls")
    )


def line_template(line: F.Column | str) -> F.Column:
    """The line with each maximal run of ASCII digits replaced by one ``#``."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "[0-9]+", "#")


def template_counts(first_seen: DataFrame) -> DataFrame:
    """Per template: distinct (run, line) rows, runs and items."""
    return count_templates(first_seen.where(F.col("line").isNotNull()).select(*RUN, line_template("line").alias("template")))


def count_templates(lines: DataFrame) -> DataFrame:
    """Rows, runs and items per template.  Each stage is a partial aggregate,
    so a template printed by every run stays cheap."""
    per_run = lines.groupBy("template", *RUN).agg(F.count(F.lit(1)).alias("_lines"))
    per_item = per_run.groupBy("template", *ITEM).agg(
        F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("_runs")
    )
    return per_item.groupBy("template").agg(
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_runs").cast("bigint").alias("n_runs"),
        F.count(F.lit(1)).alias("n_items"),
    )


def line_templates(plan: RunPlan) -> DataFrame:
    """Count how many lines, runs and items print each numeric-agnostic template."""
    return template_counts(plan.first_seen)


def run_log_text(events: DataFrame) -> DataFrame:
    """Each run's emitted log as one text, lines joined by newlines in event order."""
    logs = events.where("kind = 'log'")
    return logs.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").isNull()).alias("n_null_lines"),
        F.concat_ws(
            "\n",
            F.transform(F.array_sort(F.collect_list(F.struct("event_seq", "line"))), lambda s: s["line"]),
        ).alias("log_text"),
    )


def failed_run_tails(plan: RunPlan, outcomes: DataFrame, k: int = 20) -> DataFrame:
    """The last ``k`` log events of every failed or errored run.  Only the last
    ``k`` lines of a run in each task are shuffled; event numbers follow from
    the run's line count."""
    bad = outcomes.where(F.col("outcome").isin("failed", "error")).select(*RUN, "outcome")
    last_first = Window.partitionBy(*RUN).orderBy(*[F.col(c).desc() for c in ["poll_seq", "pos", "line"]])
    return (
        plan.first_seen.join(bad, RUN)
        .withColumn("tail_pos", F.row_number().over(last_first))
        .where(F.col("tail_pos") <= k)
        .join(plan.line_counts(), RUN)
        .select(*RUN, "tail_pos", (F.col("n_lines") - F.col("tail_pos") + 1).alias("event_seq"), "line", "outcome")
    )


def search_run_lines(plan: RunPlan, needle: str) -> DataFrame:
    """Runs whose emitted log lines contain ``needle`` (exact code points).  The
    first match's event number is the count of the run's lines up to it."""
    place = F.struct("poll_seq", "pos", "line")
    hits = plan.first_seen.where(F.col("line").contains(F.lit(needle)))
    hits = hits.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_matches"), F.min(place).alias("_first"))
    return (
        plan.first_seen.join(hits, RUN)
        .where(place <= F.col("_first"))
        .groupBy(*RUN)
        .agg(F.first("n_matches").alias("n_matches"), F.count(F.lit(1)).alias("first_event_seq"), F.first("_first.line").alias("first_line"))
    )


def run_poll_gaps(plan: RunPlan) -> DataFrame:
    """Per run, each stretch of poll numbers that never landed.

    Poll numbers count from 1, so a run whose first landed poll is above 1
    starts with a gap.  ``before_stop`` tells whether the stretch lies
    before the run's stop poll (so its lines could have changed the events).
    """
    landed = plan.facts.select(*POLL_KEY).distinct()
    gaps = (
        scans.previous(landed, RUN, "poll_seq", ["poll_seq"])
        .withColumn("first_missing", F.coalesce(F.col("prev_poll_seq"), F.lit(0)) + 1)
        .withColumn("last_missing", F.col("poll_seq") - 1)
        .where(F.col("last_missing") >= F.col("first_missing"))
    )
    return gaps.join(plan.stops.select(*RUN, "stop_poll_seq"), RUN, "left").select(
        *RUN,
        F.col("first_missing").cast("bigint"),
        F.col("last_missing").cast("bigint"),
        (F.col("last_missing") - F.col("first_missing") + 1).cast("bigint").alias("n_missing"),
        F.coalesce(F.col("last_missing") < F.col("stop_poll_seq"), F.lit(False)).alias("before_stop"),
    )
