"""Plain-SQL statements of what the run, submission, event and session
queries return, written for DuckDB over the landed tables registered as
views under their names.  Tests run them next to the Spark jobs and compare
the rows; they state the rules directly, one CTE per rule, with no concern
for scale.
"""

# Distinct polls with their error flags, status and stop flag.
POLL_FLAGS_CTE = """
p AS (
  SELECT * FROM polls
  QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id, run_id, poll_seq ORDER BY ingested_at) = 1
),
f0 AS (
  SELECT *,
    (log_http IS NULL OR log_http >= 400
      OR coalesce(try(json_type(log_body)), '') <> 'OBJECT'
      OR coalesce(try(json_type(log_body, '$.value')) <> 'ARRAY', false)) AS log_error
  FROM p
),
f1 AS (
  SELECT *,
    (NOT log_error AND (status_http IS NULL OR status_http >= 400
      OR coalesce(try(json_type(status_body)), '') <> 'OBJECT')) AS status_error
  FROM f0
),
f AS (
  SELECT *,
    CASE WHEN NOT log_error AND NOT status_error
          AND try(json_type(status_body, '$.status')) = 'VARCHAR'
         THEN json_extract_string(status_body, '$.status') END AS status
  FROM f1
),
g AS (
  SELECT *, coalesce(status IN ('Completed', 'Failed', 'Cancelled'), false) AS is_terminal,
         log_error OR status_error OR coalesce(status IN ('Completed', 'Failed', 'Cancelled'), false) AS stops
  FROM f
),
stop AS (
  SELECT workspace_id, item_id, run_id, min(poll_seq) AS stop_seq FROM g WHERE stops
  GROUP BY ALL
),
lines AS (
  SELECT workspace_id, item_id, run_id, poll_seq, pos::INT AS pos,
         CASE json_type(e) WHEN 'VARCHAR' THEN json_extract_string(e, '$')
                           WHEN 'NULL' THEN NULL ELSE e::VARCHAR END AS line
  FROM (
    SELECT workspace_id, item_id, run_id, poll_seq,
           unnest(range(len(arr))) AS pos, unnest(arr) AS e
    FROM (SELECT *, json_extract(log_body, '$.value[*]') AS arr FROM g WHERE NOT log_error)
  )
),
kept AS (
  SELECT l.* FROM lines l LEFT JOIN stop s USING (workspace_id, item_id, run_id)
  WHERE s.stop_seq IS NULL OR l.poll_seq <= s.stop_seq
),
first_seen AS (
  SELECT workspace_id, item_id, run_id, line, poll_seq, pos FROM kept
  QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id, run_id, line ORDER BY poll_seq, pos) = 1
),
log_events AS (
  SELECT workspace_id, item_id, run_id,
         row_number() OVER (PARTITION BY workspace_id, item_id, run_id ORDER BY poll_seq, pos) AS event_seq,
         poll_seq, pos, 'log' AS kind, line, NULL::VARCHAR AS status
  FROM first_seen
),
stop_rows AS (
  SELECT g.* FROM g JOIN stop s USING (workspace_id, item_id, run_id) WHERE g.poll_seq = s.stop_seq
),
events AS (
  SELECT * FROM log_events
  UNION ALL
  SELECT r.workspace_id, r.item_id, r.run_id,
         (SELECT count(*) FROM first_seen x WHERE x.workspace_id = r.workspace_id
            AND x.item_id = r.item_id AND x.run_id = r.run_id) + 1,
         r.poll_seq, NULL::INT, 'status', NULL::VARCHAR, r.status
  FROM stop_rows r WHERE NOT r.log_error AND NOT r.status_error
),
outcomes AS (
  SELECT g.workspace_id, g.item_id, g.run_id,
    CASE WHEN any_value(s.stop_seq) IS NULL THEN 'running'
         WHEN any_value(r.log_error OR r.status_error) THEN 'error'
         WHEN any_value(r.status) = 'Completed' THEN 'success' ELSE 'failed' END AS outcome,
    CASE WHEN any_value(s.stop_seq) IS NOT NULL AND NOT any_value(r.log_error OR r.status_error)
         THEN any_value(r.status) END AS terminal_status,
    any_value(s.stop_seq) AS stop_poll_seq,
    count(*) FILTER (WHERE s.stop_seq IS NULL OR g.poll_seq <= s.stop_seq) AS n_polls
  FROM g LEFT JOIN stop s USING (workspace_id, item_id, run_id)
  LEFT JOIN stop_rows r USING (workspace_id, item_id, run_id)
  GROUP BY g.workspace_id, g.item_id, g.run_id
)
"""


def _with(body: str) -> str:
    return "WITH " + POLL_FLAGS_CTE + body


FLAG_POLL_ERRORS_SQL = _with("SELECT workspace_id, item_id, run_id, poll_seq, log_error, status_error FROM g")

POLL_STATUSES_SQL = _with("SELECT workspace_id, item_id, run_id, poll_seq, status, is_terminal FROM g")

UNTIL_TERMINAL_SQL = _with(
    """SELECT g.workspace_id, g.item_id, g.run_id, g.poll_seq, coalesce(g.poll_seq = s.stop_seq, false) AS is_stop
    FROM g LEFT JOIN stop s USING (workspace_id, item_id, run_id)
    WHERE s.stop_seq IS NULL OR g.poll_seq <= s.stop_seq"""
)

EXPLODE_LOG_LINES_SQL = _with("SELECT * FROM lines")

FIRST_SEEN_LINES_SQL = _with("SELECT * FROM first_seen")

RUN_LOG_EVENTS_SQL = _with("SELECT * FROM events")

RUN_OUTCOMES_SQL = _with("SELECT * FROM outcomes")

UNSEEN_LINES_SQL = _with(
    """SELECT DISTINCT workspace_id, item_id, run_id, line FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM emitted_lines e WHERE e.workspace_id = l.workspace_id
      AND e.item_id = l.item_id AND e.run_id = l.run_id AND e.line IS NOT DISTINCT FROM l.line)"""
)

INCREMENTAL_NEW_LINES_SQL = _with(
    """SELECT workspace_id, item_id, run_id, line, poll_seq, pos FROM first_seen l
    WHERE NOT EXISTS (SELECT 1 FROM emitted_lines e WHERE e.workspace_id = l.workspace_id
      AND e.item_id = l.item_id AND e.run_id = l.run_id AND e.line IS NOT DISTINCT FROM l.line)"""
)

POLL_QUALITY_REPORT_SQL = _with(
    """SELECT workspace_id, item_id, run_id, n_rows, n_polls, n_rows - n_polls AS n_copies,
       max_seq - n_polls AS n_missing, n_log_errors, n_status_errors, n_late
    FROM (SELECT workspace_id, item_id, run_id, count(*) AS n_rows FROM polls GROUP BY ALL)
    JOIN (SELECT workspace_id, item_id, run_id, count(*) AS n_polls, max(poll_seq) AS max_seq,
            count(*) FILTER (WHERE log_error) AS n_log_errors,
            count(*) FILTER (WHERE status_error) AS n_status_errors,
            count(*) FILTER (WHERE polled_at IS NOT NULL
                               AND ingested_at > polled_at + INTERVAL 10 MINUTE) AS n_late
          FROM g GROUP BY ALL) USING (workspace_id, item_id, run_id)"""
)

ITEM_RUN_STATS_SQL = _with(
    """SELECT workspace_id, item_id, count(*) AS n_runs,
       count(*) FILTER (WHERE outcome = 'success') AS n_success,
       count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
       count(*) FILTER (WHERE outcome = 'error') AS n_error,
       count(*) FILTER (WHERE outcome = 'running') AS n_running,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('success', 'failed')) > 0
            THEN (count(*) FILTER (WHERE outcome = 'success'))::DOUBLE
                 / count(*) FILTER (WHERE outcome IN ('success', 'failed')) END AS success_rate
    FROM outcomes GROUP BY ALL"""
)

POLL_ERROR_RATES_SQL = _with(
    """SELECT day, n_polls, n_log_errors, n_status_errors, n_log_errors / n_polls AS log_error_rate,
       CASE WHEN n_polls - n_log_errors > 0 THEN n_status_errors / (n_polls - n_log_errors) END AS status_error_rate
    FROM (SELECT (polled_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_polls,
            count(*) FILTER (WHERE log_error) AS n_log_errors,
            count(*) FILTER (WHERE status_error) AS n_status_errors
          FROM g WHERE polled_at IS NOT NULL GROUP BY ALL)"""
)

FREQUENT_LOG_LINES_SQL = _with(
    """SELECT row_number() OVER (ORDER BY n_runs DESC, encode(line))::INT AS rank, line, n_runs
    FROM (SELECT line, count(*) AS n_runs FROM first_seen WHERE line IS NOT NULL GROUP BY line)
    QUALIFY rank <= 50"""
)

LINE_TEMPLATES_SQL = _with(
    """SELECT regexp_replace(line, '[0-9]+', '#', 'g') AS template, count(*) AS n_lines,
       count(DISTINCT (workspace_id, item_id, run_id)) AS n_runs,
       count(DISTINCT (workspace_id, item_id)) AS n_items
    FROM first_seen WHERE line IS NOT NULL GROUP BY ALL"""
)

RUN_LOG_TEXT_SQL = _with(
    """SELECT workspace_id, item_id, run_id, count(*) AS n_lines,
       count(*) FILTER (WHERE line IS NULL) AS n_null_lines,
       coalesce(string_agg(line, chr(10) ORDER BY event_seq), '') AS log_text
    FROM events WHERE kind = 'log' GROUP BY ALL"""
)

SEARCH_RUN_LINES_SQL = _with(
    """SELECT workspace_id, item_id, run_id, count(*) AS n_matches, min(event_seq) AS first_event_seq,
       arg_min(line, event_seq) AS first_line
    FROM events WHERE kind = 'log' AND contains(line, 'Error') GROUP BY ALL"""
)

FAILED_RUN_TAILS_SQL = _with(
    """SELECT e.workspace_id, e.item_id, e.run_id,
       (row_number() OVER (PARTITION BY e.workspace_id, e.item_id, e.run_id ORDER BY e.event_seq DESC))::INT AS tail_pos,
       e.event_seq, e.line, o.outcome
    FROM events e JOIN outcomes o USING (workspace_id, item_id, run_id)
    WHERE e.kind = 'log' AND o.outcome IN ('failed', 'error')
    QUALIFY tail_pos <= 20"""
)

STUCK_RUNS_SQL = _with(
    """SELECT o.workspace_id, o.item_id, o.run_id, max(g.poll_seq) AS last_poll_seq,
       max(g.polled_at) AS last_polled_at, arg_max(g.status, g.poll_seq) AS last_status
    FROM outcomes o JOIN g USING (workspace_id, item_id, run_id)
    WHERE o.outcome = 'running'
    GROUP BY ALL
    HAVING max(g.polled_at) IS NULL
        OR max(g.polled_at) <= (SELECT max(polled_at) FROM polls) - INTERVAL 1 HOUR"""
)

RUN_POLL_GAPS_SQL = _with(
    """SELECT x.workspace_id, x.item_id, x.run_id, x.prev + 1 AS first_missing, x.poll_seq - 1 AS last_missing,
       x.poll_seq - x.prev - 1 AS n_missing, coalesce(x.poll_seq - 1 < s.stop_seq, false) AS before_stop
    FROM (SELECT workspace_id, item_id, run_id, poll_seq,
            coalesce(lag(poll_seq) OVER (PARTITION BY workspace_id, item_id, run_id ORDER BY poll_seq), 0) AS prev
          FROM g) x
    LEFT JOIN stop s USING (workspace_id, item_id, run_id)
    WHERE x.poll_seq - x.prev > 1"""
)

# Submissions

VALIDATED_CTE = """
s AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id) = 1
),
v AS (
  SELECT submission_id, workspace_id, item_id, job_type, submitted_at,
    CASE WHEN try(json_type(response_body)) = 'OBJECT' AND try(json_type(response_body, '$.id')) IS NOT NULL
         THEN CASE json_type(response_body, '$.id') WHEN 'VARCHAR' THEN json_extract_string(response_body, '$.id')
                                                    WHEN 'NULL' THEN NULL
                                                    ELSE json_extract(response_body, '$.id')::VARCHAR END
    END AS run_id
  FROM s
),
validated AS (
  SELECT *, coalesce(run_id <> '', false) AS accepted FROM v
)
"""

VALIDATE_SUBMISSIONS_SQL = (
    "WITH " + VALIDATED_CTE + """SELECT submission_id, workspace_id, item_id, job_type, submitted_at, run_id, accepted
    FROM validated"""
)

SUBMISSION_ENDPOINTS_SQL = (
    "WITH " + VALIDATED_CTE + """SELECT submission_id, workspace_id, item_id, run_id,
      'https://jobs.example.test/v1/workspaces/' || workspace_id || '/items/' || item_id || '/jobs/' || run_id || '/getLog' AS log_url,
      'https://jobs.example.test/v1/workspaces/' || workspace_id || '/items/' || item_id || '/jobs/instances/' || run_id AS status_url
    FROM validated WHERE accepted"""
)

RUN_LEDGER_SQL = (
    "WITH " + POLL_FLAGS_CTE + ", " + VALIDATED_CTE
    + """SELECT v.submission_id, v.workspace_id, v.item_id, v.run_id, v.submitted_at, o.outcome,
       coalesce(o.n_polls, 0) AS n_polls
    FROM validated v LEFT JOIN outcomes o USING (workspace_id, item_id, run_id) WHERE v.accepted"""
)

UNMONITORED_SUBMISSIONS_SQL = (
    "WITH " + VALIDATED_CTE + """SELECT submission_id, workspace_id, item_id, run_id, submitted_at
    FROM validated v WHERE accepted AND NOT EXISTS (SELECT 1 FROM polls p WHERE p.workspace_id = v.workspace_id
      AND p.item_id = v.item_id AND p.run_id = v.run_id)"""
)

JOB_TYPE_OUTCOMES_SQL = (
    "WITH " + POLL_FLAGS_CTE + ", " + VALIDATED_CTE
    + """SELECT v.job_type, count(*) AS n_runs,
       count(*) FILTER (WHERE outcome = 'success') AS n_success,
       count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
       count(*) FILTER (WHERE outcome = 'error') AS n_error,
       count(*) FILTER (WHERE outcome = 'running') AS n_running
    FROM validated v JOIN outcomes o USING (workspace_id, item_id, run_id) WHERE v.accepted
    GROUP BY v.job_type"""
)

# Follower events

CLASSIFIED_CTE = """
d AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
c AS (
  SELECT *,
    CASE WHEN body IS NULL OR (try(json_type(body)) = 'OBJECT' AND len(json_keys(body)) = 0) THEN 'empty'
         WHEN try(json_type(body)) = 'OBJECT' AND json_type(body, '$.log') IS NOT NULL THEN 'log'
         WHEN try(json_type(body)) = 'OBJECT' AND json_type(body, '$.status') IS NOT NULL THEN
              CASE WHEN json_type(body, '$.status') = 'VARCHAR'
                    AND json_extract_string(body, '$.status') = 'Completed' THEN 'success' ELSE 'failed' END
         ELSE 'other' END AS label
  FROM d
),
classified AS (
  SELECT event_id, workspace_id, item_id, run_id, emitted_at, label,
    CASE WHEN label = 'log' THEN CASE json_type(body, '$.log') WHEN 'VARCHAR' THEN json_extract_string(body, '$.log')
                                   WHEN 'NULL' THEN NULL ELSE json_extract(body, '$.log')::VARCHAR END END AS line,
    CASE WHEN label IN ('success', 'failed') THEN
         CASE json_type(body, '$.status') WHEN 'VARCHAR' THEN json_extract_string(body, '$.status')
              WHEN 'NULL' THEN NULL ELSE json_extract(body, '$.status')::VARCHAR END END AS status
  FROM c
)
"""

CLASSIFY_EVENTS_SQL = (
    "WITH " + CLASSIFIED_CTE
    + "SELECT event_id, workspace_id, item_id, run_id, label, line, status FROM classified"
)

TRIGGER_EVENT_HANDLING_SQL = (
    "WITH " + CLASSIFIED_CTE
    + """, deciding AS (
      SELECT workspace_id, item_id, run_id, event_id AS decided_event_id, label, emitted_at AS d_at
      FROM classified WHERE label <> 'log'
      QUALIFY row_number() OVER (PARTITION BY workspace_id, item_id, run_id ORDER BY emitted_at, event_id) = 1
    ),
    runs AS (SELECT DISTINCT workspace_id, item_id, run_id FROM classified)
    SELECT r.workspace_id, r.item_id, r.run_id,
      CASE WHEN d.label IS NULL THEN 'running' WHEN d.label = 'empty' THEN 'error' ELSE d.label END AS outcome,
      d.decided_event_id,
      (SELECT count(*) FROM classified x WHERE x.workspace_id = r.workspace_id AND x.item_id = r.item_id
         AND x.run_id = r.run_id AND x.label = 'log'
         AND (d.d_at IS NULL OR (x.emitted_at, x.event_id) < (d.d_at, d.decided_event_id))) AS n_log_events,
      (SELECT count(DISTINCT coalesce(x.line, chr(0) || 'null')) FROM classified x WHERE x.workspace_id = r.workspace_id
         AND x.item_id = r.item_id AND x.run_id = r.run_id AND x.label = 'log'
         AND (d.d_at IS NULL OR (x.emitted_at, x.event_id) < (d.d_at, d.decided_event_id))) AS n_lines
    FROM runs r LEFT JOIN deciding d USING (workspace_id, item_id, run_id)"""
)

# Setup invocations and session logs

RESOLVED_CTE = """
i AS (
  SELECT * FROM invocations QUALIFY row_number() OVER (PARTITION BY invocation_id) = 1
),
resolved AS (
  SELECT invocation_id, started_at,
    CASE WHEN try(json_type(params_json)) = 'OBJECT' AND json_type(params_json, '$.tenant_id') IS NOT NULL
         THEN CASE json_type(params_json, '$.tenant_id') WHEN 'VARCHAR' THEN json_extract_string(params_json, '$.tenant_id')
                   WHEN 'NULL' THEN NULL ELSE json_extract(params_json, '$.tenant_id')::VARCHAR END
         ELSE 'default' END AS tenant_id,
    CASE WHEN try(json_type(params_json)) = 'OBJECT' AND json_type(params_json, '$.enterprise_id') IS NOT NULL
         THEN CASE json_type(params_json, '$.enterprise_id') WHEN 'VARCHAR' THEN json_extract_string(params_json, '$.enterprise_id')
                   WHEN 'NULL' THEN NULL ELSE json_extract(params_json, '$.enterprise_id')::VARCHAR END
         ELSE 'initial_setup' END AS enterprise_id
  FROM i
),
r AS (
  SELECT * FROM log_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
"""

RESOLVE_INVOCATION_PARAMS_SQL = (
    "WITH " + RESOLVED_CTE + "SELECT invocation_id, tenant_id, enterprise_id FROM resolved"
)

FILTER_LOG_LEVEL_SQL = (
    "WITH " + RESOLVED_CTE
    + "SELECT record_id, invocation_id, logged_at, level_no, message FROM r WHERE level_no >= 20"
)

SESSION_LEVEL_SUMMARY_SQL = (
    "WITH " + RESOLVED_CTE
    + """SELECT invocation_id, count(*) AS n_records,
       count(*) FILTER (WHERE level_no < 20) AS n_debug,
       count(*) FILTER (WHERE level_no >= 20 AND level_no < 30) AS n_info,
       count(*) FILTER (WHERE level_no >= 30 AND level_no < 40) AS n_warning,
       count(*) FILTER (WHERE level_no >= 40) AS n_error,
       count(*) FILTER (WHERE level_no IS NULL) AS n_unknown,
       min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM r GROUP BY invocation_id"""
)

DEDUPE_LOG_RECORDS_SQL = """SELECT record_id, any_value(invocation_id) AS invocation_id,
    any_value(logged_at) AS logged_at, any_value(level_no) AS level_no, any_value(message) AS message,
    count(*) AS copies
  FROM log_records GROUP BY record_id"""

ORPHAN_LOG_RECORDS_SQL = (
    "WITH " + RESOLVED_CTE
    + """SELECT invocation_id, count(*) AS n_records, min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM r WHERE invocation_id NOT IN (SELECT invocation_id FROM invocations) GROUP BY invocation_id"""
)

FAILED_SETUP_SESSIONS_SQL = (
    "WITH " + RESOLVED_CTE
    + """SELECT e.invocation_id, v.tenant_id, count(*) AS n_errors,
       arg_min(e.logged_at, (e.logged_at IS NULL, e.logged_at, e.record_id)) AS first_error_at,
       arg_min(e.message, (e.logged_at IS NULL, e.logged_at, e.record_id)) AS first_error_message
    FROM r e JOIN resolved v USING (invocation_id) WHERE e.level_no >= 40
    GROUP BY e.invocation_id, v.tenant_id"""
)

TENANT_LOG_VOLUME_SQL = (
    "WITH " + RESOLVED_CTE
    + """SELECT v.tenant_id, (e.logged_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_records,
       count(*) FILTER (WHERE e.level_no >= 40) AS n_errors
    FROM r e JOIN resolved v USING (invocation_id) WHERE e.logged_at IS NOT NULL
    GROUP BY ALL"""
)

LAKEHOUSE_SETUP_RESULTS_CTE = """
results AS (
  SELECT v.invocation_id, v.tenant_id, v.enterprise_id, v.started_at,
    (SELECT count(*) FROM r WHERE r.invocation_id = v.invocation_id AND r.level_no >= 20) AS n_saved,
    EXISTS (SELECT 1 FROM r WHERE r.invocation_id = v.invocation_id AND r.level_no >= 40) AS failed
  FROM resolved v
)
"""

TENANT_SETUP_HISTORY_SQL = (
    "WITH " + RESOLVED_CTE + ", " + LAKEHOUSE_SETUP_RESULTS_CTE
    + """SELECT tenant_id, count(*) AS n_setups, count(*) FILTER (WHERE failed) AS n_failed,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       arg_max(failed, (started_at, encode(invocation_id))) AS last_failed
    FROM results GROUP BY tenant_id"""
)

TENANT_ID_VARIANTS_SQL = (
    "WITH " + RESOLVED_CTE
    + """, per_text AS (
      SELECT lower(regexp_replace(tenant_id, '^\\s+|\\s+$', '', 'g')) AS canonical, tenant_id,
             count(*) AS n_invocations
      FROM resolved WHERE tenant_id IS NOT NULL GROUP BY ALL
    )
    SELECT canonical, tenant_id, n_invocations, count(*) OVER (PARTITION BY canonical) AS n_variants
    FROM per_text QUALIFY n_variants >= 2"""
)

# Query name -> SQL, for the queries these statements cover.
FAILURE_REASONS_SQL = _with(
    """SELECT error_code, message, count(*) AS n_runs, count(DISTINCT (workspace_id, item_id)) AS n_items,
       min(polled_at) AS first_at, max(polled_at) AS last_at
    FROM (SELECT *, CASE WHEN json_type(status_body, '$.failureReason.errorCode') = 'VARCHAR'
                         THEN json_extract_string(status_body, '$.failureReason.errorCode') END AS error_code,
            CASE WHEN json_type(status_body, '$.failureReason.message') = 'VARCHAR'
                 THEN json_extract_string(status_body, '$.failureReason.message') END AS message
          FROM stop_rows WHERE status IN ('Failed', 'Cancelled'))
    GROUP BY ALL"""
)

FAILED_RUN_DIFF_SQL = _with(
    """, starts AS (SELECT workspace_id, item_id, run_id, min(polled_at) AS start FROM g GROUP BY ALL),
    finished AS (SELECT * FROM outcomes JOIN starts USING (workspace_id, item_id, run_id) WHERE start IS NOT NULL),
    based AS (
      SELECT f.workspace_id, f.item_id, f.run_id, s.run_id AS baseline_run_id
      FROM finished f JOIN finished s ON s.workspace_id = f.workspace_id AND s.item_id = f.item_id AND s.start < f.start
      WHERE f.outcome IN ('failed', 'error') AND s.outcome = 'success'
      QUALIFY row_number() OVER (PARTITION BY f.workspace_id, f.item_id, f.run_id ORDER BY s.start DESC, encode(s.run_id) DESC) = 1
    ),
    t AS (SELECT *, regexp_replace(line, '[0-9]+', '#', 'g') AS template FROM first_seen WHERE line IS NOT NULL)
    SELECT t.workspace_id, t.item_id, t.run_id, baseline_run_id, template, count(*) AS n_lines,
       arg_min(line, (poll_seq, pos)) AS first_line
    FROM t JOIN based b USING (workspace_id, item_id, run_id)
    WHERE NOT EXISTS (SELECT 1 FROM t x WHERE x.workspace_id = b.workspace_id AND x.item_id = b.item_id
      AND x.run_id = b.baseline_run_id AND x.template = t.template)
    GROUP BY ALL"""
)

RECOVER_BROKEN_FOLLOWS_SQL = _with(
    """, finals AS (SELECT workspace_id, item_id, run_id, min(poll_seq) AS final_seq, arg_min(status, poll_seq) AS status
      FROM g WHERE is_terminal GROUP BY ALL),
    counting AS (
      SELECT g.*, f.final_seq, f.status AS terminal_status
      FROM g JOIN outcomes o USING (workspace_id, item_id, run_id) LEFT JOIN finals f USING (workspace_id, item_id, run_id)
      WHERE o.outcome = 'error' AND (f.final_seq IS NULL OR g.poll_seq <= f.final_seq)
    ),
    missed AS (
      SELECT DISTINCT l.workspace_id, l.item_id, l.run_id, l.line
      FROM lines l JOIN counting USING (workspace_id, item_id, run_id, poll_seq)
      WHERE NOT EXISTS (SELECT 1 FROM first_seen e WHERE e.workspace_id = l.workspace_id AND e.item_id = l.item_id
        AND e.run_id = l.run_id AND e.line IS NOT DISTINCT FROM l.line)
    )
    SELECT c.workspace_id, c.item_id, c.run_id,
       CASE any_value(terminal_status) WHEN 'Completed' THEN 'success' WHEN 'Failed' THEN 'failed'
            WHEN 'Cancelled' THEN 'failed' ELSE 'running' END AS outcome,
       any_value(terminal_status) AS terminal_status, any_value(final_seq) AS final_poll_seq,
       count(*) FILTER (WHERE log_error OR status_error) AS n_failed_polls,
       (SELECT count(*) FROM missed m WHERE m.workspace_id = c.workspace_id AND m.item_id = c.item_id AND m.run_id = c.run_id)
    FROM counting c GROUP BY c.workspace_id, c.item_id, c.run_id"""
)

DUE_POLLS_SQL = (
    "WITH " + POLL_FLAGS_CTE + ", " + VALIDATED_CTE
    + """, seen AS (SELECT workspace_id, item_id, run_id, max(poll_seq) AS last_seq, max(polled_at) AS last_at FROM g GROUP BY ALL)
    SELECT v.workspace_id, v.item_id, v.run_id, coalesce(any_value(last_seq), 0) + 1 AS next_poll_seq,
       coalesce(any_value(last_at) + INTERVAL 10 SECOND, min(v.submitted_at)) AS due_at,
       'https://jobs.example.test/v1/workspaces/' || v.workspace_id || '/items/' || v.item_id || '/jobs/' || v.run_id || '/getLog' AS log_url,
       'https://jobs.example.test/v1/workspaces/' || v.workspace_id || '/items/' || v.item_id || '/jobs/instances/' || v.run_id AS status_url
    FROM validated v LEFT JOIN outcomes o USING (workspace_id, item_id, run_id) LEFT JOIN seen USING (workspace_id, item_id, run_id)
    WHERE v.accepted AND (o.outcome IS NULL OR o.outcome = 'running')
    GROUP BY v.workspace_id, v.item_id, v.run_id"""
)

SETUP_FAILURE_RECORDS_SQL = (
    "WITH " + RESOLVED_CTE
    + """SELECT s.step_id, s.invocation_id, sha256(s.invocation_id) AS log_session_id,
       CASE WHEN v.invocation_id IS NULL THEN 'default' ELSE v.tenant_id END AS tenant_id,
       CASE WHEN v.invocation_id IS NULL THEN 'initial_setup' ELSE v.enterprise_id END AS enterprise_id,
       CASE WHEN v.invocation_id IS NULL THEN 'initial_setup' ELSE v.enterprise_id END AS logger_name,
       s.ended_at AS logged_at, 40 AS level_no, 'Setup step ' || s.step || ' failed: ' || s.error AS message
    FROM (SELECT DISTINCT * FROM setup_steps) s LEFT JOIN resolved v USING (invocation_id)
    WHERE s.error IS NOT NULL"""
)

RUN_LOG_RECORDS_SQL = _with(
    r"""SELECT workspace_id, item_id, run_id, event_seq, logged_at,
       CASE WHEN logged_at IS NULL THEN 20 ELSE CASE level WHEN 'DEBUG' THEN 10 WHEN 'INFO' THEN 20 WHEN 'WARN' THEN 30
            WHEN 'WARNING' THEN 30 WHEN 'ERROR' THEN 40 ELSE 50 END END AS level_no,
       CASE WHEN logged_at IS NULL THEN line ELSE ltrim(substr(line, length(head) + 1), ' ') END AS message
    FROM (
      SELECT *, try_strptime(regexp_extract(head, '^[^,]*,[0-9]{3}'), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
             regexp_extract(head, '[A-Z]+$') AS level
      FROM (
        SELECT *, regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} +(DEBUG|INFO|WARN|WARNING|ERROR|CRITICAL|FATAL))( |\z)', 1) AS head
        FROM log_events
      )
    )"""
)

RETIRE_STOPPED_RUNS_SQL = _with(
    """SELECT o.workspace_id, o.item_id, o.run_id, o.outcome, a.n_polls, e.n_events
    FROM outcomes o
    JOIN (SELECT workspace_id, item_id, run_id, count(*) AS n_polls, max(ingested_at) AS last_at FROM p GROUP BY ALL) a USING (workspace_id, item_id, run_id)
    JOIN (SELECT workspace_id, item_id, run_id, count(*) AS n_events FROM events GROUP BY ALL) e USING (workspace_id, item_id, run_id)
    WHERE o.outcome IN ('success', 'failed') AND a.last_at < (SELECT max(ingested_at) FROM p) - INTERVAL 7 DAY"""
)

URL_RULE_HITS_SQL = """
WITH rest AS (
  SELECT row_number() OVER () AS page, substr(url, strpos(url, '://') + 3) AS rest FROM pages WHERE contains(url, '://')
),
address AS (
  SELECT page, lower(regexp_replace(regexp_replace(regexp_extract(rest, '^[^/?#]*'), '^.*@', ''), ':[0-9]*$', '')) AS host,
         coalesce(nullif(regexp_extract(rest, '^[^/?#]*([^?#]*)', 1), ''), '/') AS path
  FROM rest
),
r AS (SELECT DISTINCT * FROM url_rules),
m AS (
  SELECT page, rule_id, row_number() OVER (PARTITION BY page ORDER BY rule_id) AS place
  FROM address JOIN r ON (domain IS NULL OR host = lower(domain) OR ends_with(host, '.' || lower(domain)))
    AND (path_prefix IS NULL OR starts_with(path, path_prefix))
)
SELECT r.rule_id, r.action, count(m.page) AS n_matched, count(m.page) FILTER (WHERE m.place = 1) AS n_decided
FROM r LEFT JOIN m USING (rule_id) GROUP BY ALL
"""

QUERIES = {
    "run_log_records": RUN_LOG_RECORDS_SQL,
    "retire_stopped_runs": RETIRE_STOPPED_RUNS_SQL,
    "url_rule_hits": URL_RULE_HITS_SQL,
    "setup_failure_records": SETUP_FAILURE_RECORDS_SQL,
    "flag_poll_errors": FLAG_POLL_ERRORS_SQL,
    "poll_statuses": POLL_STATUSES_SQL,
    "until_terminal": UNTIL_TERMINAL_SQL,
    "explode_log_lines": EXPLODE_LOG_LINES_SQL,
    "first_seen_lines": FIRST_SEEN_LINES_SQL,
    "run_log_events": RUN_LOG_EVENTS_SQL,
    "run_outcomes": RUN_OUTCOMES_SQL,
    "unseen_lines": UNSEEN_LINES_SQL,
    "incremental_new_lines": INCREMENTAL_NEW_LINES_SQL,
    "poll_quality_report": POLL_QUALITY_REPORT_SQL,
    "item_run_stats": ITEM_RUN_STATS_SQL,
    "poll_error_rates": POLL_ERROR_RATES_SQL,
    "frequent_log_lines": FREQUENT_LOG_LINES_SQL,
    "line_templates": LINE_TEMPLATES_SQL,
    "run_log_text": RUN_LOG_TEXT_SQL,
    "search_run_lines": SEARCH_RUN_LINES_SQL,
    "failed_run_tails": FAILED_RUN_TAILS_SQL,
    "stuck_runs": STUCK_RUNS_SQL,
    "failure_reasons": FAILURE_REASONS_SQL,
    "failed_run_diff": FAILED_RUN_DIFF_SQL,
    "recover_broken_follows": RECOVER_BROKEN_FOLLOWS_SQL,
    "due_polls": DUE_POLLS_SQL,
    "run_poll_gaps": RUN_POLL_GAPS_SQL,
    "validate_submissions": VALIDATE_SUBMISSIONS_SQL,
    "submission_endpoints": SUBMISSION_ENDPOINTS_SQL,
    "run_ledger": RUN_LEDGER_SQL,
    "unmonitored_submissions": UNMONITORED_SUBMISSIONS_SQL,
    "job_type_outcomes": JOB_TYPE_OUTCOMES_SQL,
    "classify_events": CLASSIFY_EVENTS_SQL,
    "trigger_event_handling": TRIGGER_EVENT_HANDLING_SQL,
    "resolve_invocation_params": RESOLVE_INVOCATION_PARAMS_SQL,
    "filter_log_level": FILTER_LOG_LEVEL_SQL,
    "session_level_summary": SESSION_LEVEL_SUMMARY_SQL,
    "dedupe_log_records": DEDUPE_LOG_RECORDS_SQL,
    "orphan_log_records": ORPHAN_LOG_RECORDS_SQL,
    "failed_setup_sessions": FAILED_SETUP_SESSIONS_SQL,
    "tenant_log_volume": TENANT_LOG_VOLUME_SQL,
    "tenant_setup_history": TENANT_SETUP_HISTORY_SQL,
    "tenant_id_variants": TENANT_ID_VARIANTS_SQL,
}
