"""Declared schemas of the landed tables.

Files are always read with these schemas so that a partly broken landing
never changes column types (for example a partition value ``007`` stays
text instead of becoming the integer 7).
"""

POLLS = (
    "workspace_id STRING, item_id STRING, run_id STRING, poll_seq BIGINT, "
    "request_id STRING, polled_at TIMESTAMP, ingested_at TIMESTAMP, "
    "log_http INT, log_body STRING, status_http INT, status_body STRING"
)

SUBMISSIONS = (
    "submission_id BIGINT, workspace_id STRING, item_id STRING, job_type STRING, "
    "submitted_at TIMESTAMP, response_body STRING"
)

TRIGGER_EVENTS = (
    "event_id BIGINT, workspace_id STRING, item_id STRING, run_id STRING, "
    "emitted_at TIMESTAMP, body STRING"
)

EMITTED_LINES = "workspace_id STRING, item_id STRING, run_id STRING, line STRING"

INVOCATIONS = (
    "invocation_id STRING, dag_id STRING, started_at TIMESTAMP, params_json STRING"
)

LOG_RECORDS = (
    "record_id BIGINT, invocation_id STRING, logged_at TIMESTAMP, "
    "level_no INT, message STRING"
)

SETUP_STEPS = "step_id BIGINT, invocation_id STRING, step STRING, ended_at TIMESTAMP, error STRING"

TREE_FILES = "root STRING, rel_path STRING, kind STRING, content STRING"

SCAN_ROOTS = "root STRING, run_order INT"

PAGES = "page_id BIGINT, url STRING, html STRING"

URL_RULES = "rule_id BIGINT, domain STRING, path_prefix STRING, action STRING"

RUN_EVENTS = (
    "workspace_id STRING, item_id STRING, run_id STRING, event_seq BIGINT, "
    "poll_seq BIGINT, pos INT, kind STRING, line STRING, status STRING"
)

RUN_OUTCOMES = (
    "workspace_id STRING, item_id STRING, run_id STRING, outcome STRING, "
    "terminal_status STRING, stop_poll_seq BIGINT, n_polls BIGINT"
)

TAGGED_LOGS = (
    "record_id BIGINT, invocation_id STRING, log_session_id STRING, "
    "tenant_id STRING, enterprise_id STRING, logger_name STRING, "
    "logged_at TIMESTAMP, level_no INT, message STRING"
)

INVENTORY = (
    "root STRING, path STRING, parent STRING, name STRING, is_dir BOOLEAN, "
    "size BIGINT, depth INT"
)

TABLES = {
    "polls": POLLS,
    "submissions": SUBMISSIONS,
    "trigger_events": TRIGGER_EVENTS,
    "emitted_lines": EMITTED_LINES,
    "invocations": INVOCATIONS,
    "log_records": LOG_RECORDS,
    "setup_steps": SETUP_STEPS,
    "scheduled_polls": POLLS,
    "tree_files": TREE_FILES,
    "scan_roots": SCAN_ROOTS,
    "pages": PAGES,
    "url_rules": URL_RULES,
}

# Columns that identify one landed row; rows equal on them are copies.
ROW_KEYS = {
    "polls": ["workspace_id", "item_id", "run_id", "poll_seq"],
    "submissions": ["submission_id"],
    "trigger_events": ["event_id"],
    "invocations": ["invocation_id"],
    "log_records": ["record_id"],
    "setup_steps": ["step_id"],
    "tree_files": ["root", "rel_path"],
}
