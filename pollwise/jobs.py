"""Batch jobs: each reads the landed tables of one folder and returns a result.

Every function takes ``(spark, folder)`` where ``folder`` holds the landed
tables as ``<name>.parquet``, reads them with their declared schemas and
returns a DataFrame.  Jobs that publish (to lakehouse layers or session-log
folders) write under the shared folder named by ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise import schemas
from pollwise.operators import addresses, approx, failures, followers, run_records, run_reports, runs, sessions, submissions
from pollwise.operators.runs import RunPlan
from pollwise.sources import lakehouse
from pollwise.sources.tables import read_table

# Service address used for poll endpoints unless a caller passes its own.
DEFAULT_BASE_URL = "https://jobs.example.test"
DEFAULT_NEEDLE = "Error"


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "polls")


def _plan(spark: SparkSession, folder: str) -> RunPlan:
    return RunPlan(_polls(spark, folder))


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.validate_submissions(read_table(spark, folder, "submissions"))


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.resolve_invocation_params(read_table(spark, folder, "invocations"))


# --- polls: flags, stops, lines, events and outcomes -------------------------


def flag_poll_errors(spark: SparkSession, folder: str) -> DataFrame:
    return runs.flag_poll_errors(_polls(spark, folder))


def poll_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return runs.poll_statuses(_polls(spark, folder))


def until_terminal(spark: SparkSession, folder: str) -> DataFrame:
    return runs.until_terminal(_polls(spark, folder))


def explode_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return runs.explode_log_lines(_polls(spark, folder))


def first_seen_lines(spark: SparkSession, folder: str) -> DataFrame:
    return runs.first_seen_lines(_polls(spark, folder))


def unseen_lines(spark: SparkSession, folder: str) -> DataFrame:
    return runs.unseen_lines(_polls(spark, folder), read_table(spark, folder, "emitted_lines"))


def run_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every run, published to the silver layer and read back."""
    events = runs.run_log_events(_polls(spark, folder))
    root = lakehouse.storage_root(spark, "run_log_events", folder)
    return lakehouse.publish(spark, events, lakehouse.SILVER, "run_events", root)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every run, published to the gold layer and read back."""
    outcomes = runs.run_outcomes(_polls(spark, folder))
    root = lakehouse.storage_root(spark, "run_outcomes", folder)
    return lakehouse.publish(spark, outcomes, lakehouse.GOLD, "run_outcomes", root)


def incremental_new_lines(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Lines that no earlier load into ``store`` has emitted; see ``incremental.load_new_lines``.

    By default the store lies in the job's own storage, so a second call returns nothing new.
    """
    from pollwise.operators import incremental

    store = store or f"{lakehouse.storage_root(spark, 'incremental_new_lines', folder)}/emitted"
    return incremental.load_new_lines(spark, _polls(spark, folder), read_table(spark, folder, "emitted_lines"), store)


# --- polls: reports ----------------------------------------------------------


def poll_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    polls = _polls(spark, folder)
    return run_reports.poll_quality_report(polls, RunPlan(polls))


def late_polls(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.late_polls(_plan(spark, folder))


def polls_after_terminal(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.polls_after_terminal(_plan(spark, folder))


def snapshot_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.snapshot_overlap(_plan(spark, folder))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return run_reports.run_durations(plan, plan.outcomes())


def item_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.item_run_stats(_plan(spark, folder).outcomes())


def workspace_daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return run_reports.workspace_daily_outcomes(plan, plan.outcomes())


def poll_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.poll_error_rates(_plan(spark, folder))


def status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.status_timeline(_plan(spark, folder))


def stuck_runs(spark: SparkSession, folder: str, idle_seconds: int = 3600) -> DataFrame:
    plan = _plan(spark, folder)
    return run_reports.stuck_runs(plan, plan.outcomes(), idle_seconds)


def run_poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.run_poll_gaps(_plan(spark, folder))


def frequent_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.frequent_log_lines(_plan(spark, folder))


def top_noisy_items(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.top_noisy_items(_plan(spark, folder))


def workspace_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.workspace_concurrency(_plan(spark, folder))


def item_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return run_reports.item_failure_streaks(plan, plan.outcomes())


def repeated_lines_in_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.repeated_lines_in_snapshot(_plan(spark, folder))


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.line_templates(_plan(spark, folder))


def run_log_text(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports.run_log_text(_plan(spark, folder).log_events())


def failed_run_tails(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    plan = _plan(spark, folder)
    return run_reports.failed_run_tails(plan, plan.outcomes(), k)


def search_run_lines(spark: SparkSession, folder: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    return run_reports.search_run_lines(_plan(spark, folder), needle)


# --- polls: approximate summaries and samples --------------------------------


def approx_distinct_lines_per_item(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_lines_per_item(_plan(spark, folder))


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return approx.approx_duration_percentiles(run_reports.run_durations(plan, plan.outcomes()))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_ingest_lag_quantiles(_plan(spark, folder))


def approx_top_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_log_lines(_plan(spark, folder))


def sample_runs_by_outcome(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return approx.sample_runs_by_outcome(_plan(spark, folder).outcomes(), fraction, seed)


def failure_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    from pollwise.operators import learned

    plan = _plan(spark, folder)
    return learned.failure_risk_scores(plan, plan.outcomes())


def rare_line_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from pollwise.operators import learned

    return learned.rare_line_anomalies(_plan(spark, folder))


# --- failures ----------------------------------------------------------------


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return failures.failure_reasons(_plan(spark, folder))


def failed_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return failures.failed_run_diff(plan, plan.outcomes())


def recover_broken_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Resume runs that broke off at a failed fetch; the missed lines go to ``telemetry_silver.recovered_lines``."""
    plan = _plan(spark, folder)
    root = lakehouse.storage_root(spark, "recover_broken_follows", folder)
    lines = failures.recovered_lines(plan).repartition(*runs.RUN).sortWithinPartitions(*runs.RUN, "line_no")
    return failures.recover_broken_follows(plan, lakehouse.publish(spark, lines, lakehouse.SILVER, "recovered_lines", root))


def failure_risk_backtest(spark: SparkSession, folder: str, cut: datetime = datetime(2026, 3, 21, tzinfo=timezone.utc), k: int = 10) -> DataFrame:
    """Test failure prediction on scheduled runs; see ``backtest``."""
    from pollwise.operators import backtest

    return backtest.failure_risk_backtest(read_table(spark, folder, "scheduled_polls"), cut, k)


# --- submissions -------------------------------------------------------------


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return _validated(spark, folder)


def submission_endpoints(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return submissions.submission_endpoints(_validated(spark, folder), base_url)


def due_polls(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL, interval_seconds: int = 10) -> DataFrame:
    return submissions.due_polls(_validated(spark, folder), _plan(spark, folder), base_url, interval_seconds)


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    ledger = submissions.run_ledger(_validated(spark, folder), _plan(spark, folder).outcomes())
    return ledger.drop("job_type")


def unmonitored_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.unmonitored_submissions(_validated(spark, folder), _polls(spark, folder))


def orphan_polls(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.orphan_polls(_plan(spark, folder), _validated(spark, folder))


def submission_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.submission_wait_times(_plan(spark, folder), _validated(spark, folder))


def job_type_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    ledger = submissions.run_ledger(_validated(spark, folder), _plan(spark, folder).outcomes())
    return submissions.job_type_outcomes(ledger)


def resubmit_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.resubmit_after_failure(_validated(spark, folder), _plan(spark, folder).outcomes())


def job_run_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monitoring job; see ``monitor.run_monitor``."""
    from pollwise.plans import monitor

    root = lakehouse.storage_root(spark, "job_run_monitor", folder)
    return monitor.run_monitor(
        spark, read_table(spark, folder, "submissions"), _polls(spark, folder), root
    )


# --- follower events ---------------------------------------------------------


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    return followers.classify_events(read_table(spark, folder, "trigger_events"))


def trigger_event_handling(spark: SparkSession, folder: str) -> DataFrame:
    """Decide each followed run's result; the handled events are logged to
    ``telemetry_silver.handled_events``."""
    events = read_table(spark, folder, "trigger_events")
    root = lakehouse.storage_root(spark, "trigger_event_handling", folder)
    lakehouse.publish(spark, followers.handled_event_records(events), lakehouse.SILVER, "handled_events", root)
    return followers.trigger_event_handling(events)


def event_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return followers.event_redelivery_report(read_table(spark, folder, "trigger_events"))


def render_run_messages(spark: SparkSession, folder: str) -> DataFrame:
    classified = followers.classify_events(read_table(spark, folder, "trigger_events"))
    return followers.render_run_messages(_validated(spark, folder), classified)


# --- setup invocations and session logs --------------------------------------


def resolve_invocation_params(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved(spark, folder)


def run_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return run_records.run_log_records(_plan(spark, folder))


def tag_session_logs(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.tag_session_logs(read_table(spark, folder, "log_records"), _resolved(spark, folder))


def filter_log_level(spark: SparkSession, folder: str, min_level: int = sessions.INFO) -> DataFrame:
    records = sessions.distinct_records(read_table(spark, folder, "log_records"))
    return sessions.filter_log_level(records, min_level)


def session_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_level_summary(read_table(spark, folder, "log_records"))


def failed_setup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.failed_setup_sessions(_resolved(spark, folder), read_table(spark, folder, "log_records"))


def tenant_log_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.tenant_log_volume(_resolved(spark, folder), read_table(spark, folder, "log_records"))


def dedupe_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.dedupe_log_records(read_table(spark, folder, "log_records"))


def orphan_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.orphan_log_records(read_table(spark, folder, "log_records"), read_table(spark, folder, "invocations"))


def tenant_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.tenant_id_variants(_resolved(spark, folder))


def _setup_results(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.setup_results(
        read_table(spark, folder, "invocations"), _resolved(spark, folder), read_table(spark, folder, "log_records")
    )


def tenant_setup_history(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.tenant_setup_history(_setup_results(spark, folder))


def _saved_records(spark: SparkSession, folder: str) -> DataFrame:
    tagged = sessions.tag_session_logs(read_table(spark, folder, "log_records"), _resolved(spark, folder))
    return sessions.filter_log_level(tagged)


def save_session_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tagged INFO-and-above records per session, then read them back."""
    root = lakehouse.storage_root(spark, "save_session_logs", folder)
    lakehouse.save_session_logs(_saved_records(spark, folder), root)
    return lakehouse.read_session_logs(spark, root, schemas.TAGGED_LOGS)


def setup_failure_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record failed setup steps, and save them with the other records of their sessions."""
    found = sessions.setup_failure_records(read_table(spark, folder, "setup_steps"), _resolved(spark, folder))
    root = lakehouse.storage_root(spark, "setup_failure_records", folder)
    others = _saved_records(spark, folder).join(found.select("log_session_id").distinct(), "log_session_id", "left_semi")
    steps = found.withColumn("record_id", F.lit(None).cast("bigint")).drop("step_id")  # steps have no number among the log records
    lakehouse.save_session_logs(others.select(*sessions.TAGGED_COLUMNS).unionByName(steps), root)
    return found


def lakehouse_setup_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The whole setup job: layers, base folders, per-session saves and results."""
    root = lakehouse.storage_root(spark, "lakehouse_setup_logs", folder)
    lakehouse.create_layers(spark)
    lakehouse.create_base_folders(spark, root)
    lakehouse.save_session_logs(_saved_records(spark, folder), root)
    return _setup_results(spark, folder).drop("started_at")


def setup_lakehouse_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the layers and save the distinct polls into bronze, twice."""
    root = lakehouse.storage_root(spark, "setup_lakehouse_layers", folder)
    distinct = _polls(spark, folder).distinct()
    for _ in range(2):
        lakehouse.create_layers(spark)
        lakehouse.write_layer(distinct, lakehouse.BRONZE, "polls", f"{root}/{lakehouse.BRONZE}/polls")
    return lakehouse.layer_table_counts(spark, root)


def land_polls_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land the poll files into bronze; unusable rows go to quarantine."""
    from pollwise.plans import landing

    root = lakehouse.storage_root(spark, "land_polls_bronze", folder)
    return landing.land_polls(spark, f"{folder}/polls.parquet", root)


def retire_stopped_runs(spark: SparkSession, folder: str, keep_days: int = 7) -> DataFrame:
    """Land the poll files, then archive runs that finished long ago and delete their polls."""
    from pollwise.plans import retention

    root = lakehouse.storage_root(spark, "retire_stopped_runs", folder)
    retention.land_polls_by_day(spark, _polls(spark, folder), root)
    return retention.retire_stopped_runs(spark, root, keep_days)


# --- web pages -----------------------------------------------------------------


def url_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    return addresses.url_rule_hits(read_table(spark, folder, "pages"), read_table(spark, folder, "url_rules"))
