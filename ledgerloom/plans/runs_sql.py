"""Reference SQL (DuckDB dialect) for the run analytics jobs, used by the tests.

Written with DuckDB's JSON functions and string splitting, independently of
the Spark plans.
"""

_FILES = r"""
files AS (
  SELECT run_id, path, modified_at, kind, body,
    CASE WHEN trim(body) = '' THEN 'empty'
         WHEN kind = 'status' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_extract(body, '$.iteration') IS NOT NULL THEN 'ok'
         WHEN kind = 'decisions' AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 'ok'
         WHEN kind = 'approvals' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND coalesce(json_type(json_extract(body, '$.decisions')) = 'ARRAY', false) THEN 'ok'
         WHEN kind IN ('log', 'other') THEN 'ok'
         ELSE 'unparseable' END AS parse_status
  FROM (
    SELECT DISTINCT run_id, path, modified_at,
      CASE WHEN regexp_extract(path, '([^/]*)$', 1) = 'current_status.json' THEN 'status'
           WHEN regexp_extract(path, '([^/]*)$', 1) = 'decisions_log.json' THEN 'decisions'
           WHEN regexp_extract(path, '([^/]*)$', 1) = 'approval_audit.json' THEN 'approvals'
           WHEN ends_with(path, '.log') THEN 'log' ELSE 'other' END AS kind,
      regexp_replace(body, '^' || chr(65279), '') AS body
    FROM run_files)
),
"""

_LOG_RE = r"'^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - \[([^\]]+)\](?: (.*))?$'"


def _lines(src: str) -> str:
    return f"""
  SELECT run_id, path, modified_at, line_no, ts, agent, message FROM (
    SELECT run_id, path, modified_at, CAST(i AS INTEGER) AS line_no,
      regexp_replace(arr[i], '\\r$', '') AS line
    FROM (SELECT run_id, path, modified_at, string_split(body, chr(10)) AS arr FROM {src}),
      range(1, len(arr) + 1) AS r(i)
  ), LATERAL (SELECT
      try_strptime(regexp_extract(line, {_LOG_RE}, 1), '%Y-%m-%d %H:%M:%S') AS ts,
      regexp_extract(line, {_LOG_RE}, 2) AS agent,
      regexp_extract(line, {_LOG_RE}, 3) AS message)
  WHERE regexp_matches(line, {_LOG_RE}) AND ts IS NOT NULL
"""


_LOGS = "WITH" + _FILES + f"""
latest_logs AS (
  SELECT arg_max(run_id, modified_at) AS run_id, path, max(modified_at) AS modified_at,
    arg_max(body, modified_at) AS body
  FROM files WHERE kind = 'log' GROUP BY path
),
log_lines AS ({_lines('latest_logs')}),
"""

PARSE_RUN_LOGS_SQL = _LOGS + "dummy AS (SELECT 1) SELECT run_id, path, line_no, ts, agent, message FROM log_lines"

LOAD_RUN_ARTIFACTS_SQL = "WITH" + _FILES + f"""
all_log_lines AS ({_lines("(SELECT * FROM files WHERE kind = 'log' AND parse_status = 'ok')")}),
log_counts AS (SELECT path, modified_at, count(*) AS n FROM all_log_lines GROUP BY ALL)
SELECT f.run_id, f.path, f.modified_at, f.kind, f.parse_status,
  CAST(CASE WHEN f.parse_status <> 'ok' THEN 0
            WHEN f.kind = 'status' THEN 1
            WHEN f.kind = 'decisions' THEN json_array_length(f.body)
            WHEN f.kind = 'approvals' THEN json_array_length(json_extract(f.body, '$.decisions'))
            WHEN f.kind = 'log' THEN coalesce(c.n, 0) ELSE 0 END AS INTEGER) AS n_records
FROM files f LEFT JOIN log_counts c USING (path, modified_at)
"""


def _latest(kind: str) -> str:
    return f"""
  SELECT run_id, max(modified_at) AS modified_at, arg_max(body, modified_at) AS body
  FROM files WHERE kind = '{kind}' AND parse_status = 'ok' GROUP BY run_id
"""


RUN_STATUS_SQL = "WITH" + _FILES + f"""
snap AS ({_latest('status')}),
s AS (
  SELECT run_id, modified_at, CAST(json_extract(body, '$.iteration') AS INTEGER) AS iteration,
    coalesce(CAST(json_extract(body, '$.running_agents') AS VARCHAR[]), []) AS running,
    coalesce(CAST(json_extract(body, '$.completed_agents') AS VARCHAR[]), []) AS done,
    json_extract_string(body, '$.last_message') AS last_message
  FROM snap
)
SELECT run_id, modified_at AS snapshot_at, iteration,
  CASE WHEN contains(lower(coalesce(last_message, '')), 'error') OR contains(lower(coalesce(last_message, '')), 'failed')
         THEN 'error'
       WHEN list_contains(done, 'organizer') AND len(running) = 0 THEN 'complete'
       WHEN len(running) > 0 THEN 'running'
       WHEN iteration > 0 THEN 'paused' ELSE 'idle' END AS status,
  last_message,
  map_from_entries(list_transform(['analyst', 'coder', 'formatter', 'reviewer', 'ticketer', 'tester', 'fixer', 'organizer'],
    lambda a: {{'k': a, 'v': CASE WHEN list_contains(running, a) THEN 'running'
                                 WHEN list_contains(done, a) THEN 'done' ELSE 'waiting' END}})) AS agent_states
FROM s
"""

AGENT_PERFORMANCE_SQL = r"""
WITH calls AS (SELECT DISTINCT * FROM agent_calls),
roster AS (SELECT unnest(['analyst', 'coder', 'formatter', 'reviewer', 'ticketer', 'tester', 'fixer', 'organizer']) AS agent),
grid AS (SELECT r.run_id, ro.agent FROM (SELECT DISTINCT run_id FROM calls) r, roster ro),
t AS (
  SELECT run_id, agent, count(*) AS calls, count(*) FILTER (WHERE success) AS successes,
    count(*) FILTER (WHERE NOT success) AS failures, coalesce(sum(duration_s), 0.0) AS total_time,
    coalesce(sum(issues_found), 0) AS issues, max(started_at) AS last_run,
    arg_max(error, (started_at, seq)) FILTER (WHERE error IS NOT NULL) AS last_error
  FROM calls GROUP BY ALL
)
SELECT g.run_id, g.agent, coalesce(t.calls, 0) AS calls, coalesce(t.successes, 0) AS successes,
  coalesce(t.failures, 0) AS failures, coalesce(t.total_time, 0.0) AS total_time,
  CASE WHEN coalesce(t.calls, 0) = 0 THEN 0.0 ELSE t.total_time / t.calls END AS mean_time,
  CAST(coalesce(t.issues, 0) AS BIGINT) AS issues_found, CAST(coalesce(t.issues, 0) AS BIGINT) AS issues_fixed,
  t.last_run, t.last_error,
  CASE WHEN coalesce(t.calls, 0) = 0 THEN 0.0 ELSE t.successes * 100.0 / t.calls END AS success_pct
FROM grid g LEFT JOIN t USING (run_id, agent)
"""

_APPROVALS = "WITH" + _FILES + f"""
ap AS ({_latest('approvals')}),
entries AS (
  SELECT run_id, i AS pos, json_extract_string(body, '$.decisions[' || (i - 1) || '].step_name') AS step_name,
    json_extract_string(body, '$.decisions[' || (i - 1) || '].status') AS status
  FROM ap, range(1, CAST(json_array_length(json_extract(body, '$.decisions')) AS BIGINT) + 1) AS r(i)
),
"""

APPROVAL_SUMMARY_SQL = _APPROVALS + r"""
dummy AS (SELECT 1)
SELECT ap.run_id, CAST(json_array_length(json_extract(ap.body, '$.decisions')) AS INTEGER) AS total,
  CAST(count(e.pos) FILTER (WHERE e.status = 'APPROVED') AS INTEGER) AS approved,
  CAST(count(e.pos) FILTER (WHERE e.status = 'REJECTED') AS INTEGER) AS rejected,
  CAST(count(e.pos) FILTER (WHERE e.status = 'APPROVED_WITH_CHANGES') AS INTEGER) AS approved_with_changes,
  CAST(count(e.pos) FILTER (WHERE e.status = 'SKIPPED') AS INTEGER) AS skipped,
  CAST(count(e.pos) FILTER (WHERE e.status = 'PENDING') AS INTEGER) AS pending
FROM ap LEFT JOIN entries e USING (run_id) GROUP BY ap.run_id, ap.body
"""

LATEST_APPROVAL_SQL = _APPROVALS + r"""
steps AS (SELECT unnest(['analyze', 'generate', 'review', 'test', 'fix', 'organize']) AS step_name),
last AS (SELECT run_id, step_name, arg_max(status, pos) AS last_status FROM entries GROUP BY ALL)
SELECT ap.run_id, s.step_name, l.last_status,
  l.last_status IS NULL OR l.last_status IN ('APPROVED', 'APPROVED_WITH_CHANGES') AS approved,
  coalesce(l.last_status = 'REJECTED', false) AS rejected
FROM ap, steps s LEFT JOIN last l ON l.run_id = ap.run_id AND l.step_name = s.step_name
"""

_DECISIONS = "WITH" + _FILES + f"""
dl AS ({_latest('decisions')}),
dec AS (
  SELECT run_id, CAST(i AS INTEGER) AS pos, CAST(json_array_length(body) AS INTEGER) AS n,
    json_extract_string(body, '$[' || (i - 1) || '].agent') AS agent,
    json_extract_string(body, '$[' || (i - 1) || '].decision') AS decision,
    TRY_CAST(json_extract(body, '$[' || (i - 1) || '].confidence') AS INTEGER) AS confidence,
    json_extract_string(body, '$[' || (i - 1) || '].timestamp') AS timestamp,
    json_extract_string(body, '$[' || (i - 1) || '].technical_reasoning') AS technical_reasoning
  FROM dl, range(1, CAST(json_array_length(body) AS BIGINT) + 1) AS r(i)
)
"""

RECENT_DECISIONS_SQL = _DECISIONS + """
SELECT run_id, pos, agent, decision, confidence, timestamp FROM dec WHERE pos > n - 10
"""

DECISION_NEXT_STEP_SQL = _DECISIONS + """
SELECT run_id, pos, agent, decision,
  CASE WHEN agent = 'reviewer' AND decision = 'REJECT' THEN 'Routing to fixer for improvements'
       WHEN agent = 'reviewer' AND decision = 'APPROVE' THEN 'Moving to organizer'
       WHEN agent = 'fixer' AND decision = 'FIXED' THEN 'Re-reviewing with reviewer'
       WHEN agent = 'tester' AND decision = 'PASS' THEN 'Code quality acceptable'
       WHEN agent = 'tester' AND decision = 'FAIL' THEN 'Looping back to fixer'
       ELSE 'Moving to next phase' END AS next_step,
  left(technical_reasoning, 500) AS reasoning
FROM dec
"""

RUN_SUMMARY_SQL = _LOGS + f"""
snap AS ({_latest('status')}),
c AS (SELECT run_id, count(*) AS calls, count(*) FILTER (WHERE success) AS ok
      FROM (SELECT DISTINCT * FROM agent_calls) GROUP BY run_id),
lg AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts FROM log_lines GROUP BY run_id),
runs AS (SELECT run_id FROM agent_calls UNION SELECT run_id FROM run_files)
SELECT r.run_id, coalesce(c.calls, 0) AS calls,
  CASE WHEN coalesce(c.calls, 0) > 0 THEN c.ok * 100.0 / c.calls
       WHEN s.run_id IS NULL THEN 0.0
       ELSE least(len(coalesce(CAST(json_extract(s.body, '$.completed_agents') AS VARCHAR[]), [])) / 8.0 * 100.0, 100.0)
  END AS success_pct,
  lg.first_ts, lg.last_ts, CAST(epoch(lg.last_ts) - epoch(lg.first_ts) AS BIGINT) AS duration_s
FROM runs r LEFT JOIN c USING (run_id) LEFT JOIN lg USING (run_id) LEFT JOIN snap s USING (run_id)
"""

AGENT_PERFORMANCE_STREAM_SQL = "SELECT * FROM (" + AGENT_PERFORMANCE_SQL + ") WHERE calls > 0"

RUN_STATUS_STREAM_SQL = _LOGS + f"""
snap AS ({_latest('status')}),
s AS (
  SELECT run_id, CAST(json_extract(body, '$.iteration') AS INTEGER) AS iteration,
    coalesce(CAST(json_extract(body, '$.running_agents') AS VARCHAR[]), []) AS running,
    coalesce(CAST(json_extract(body, '$.completed_agents') AS VARCHAR[]), []) AS done,
    lower(coalesce(json_extract_string(body, '$.last_message'), '')) AS msg
  FROM snap
),
lg AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts FROM log_lines GROUP BY run_id)
SELECT s.run_id,
  CASE WHEN contains(msg, 'error') OR contains(msg, 'failed') THEN 'error'
       WHEN list_contains(done, 'organizer') AND len(running) = 0 THEN 'complete'
       WHEN len(running) > 0 THEN 'running'
       WHEN iteration > 0 THEN 'paused' ELSE 'idle' END AS status,
  s.iteration, lg.first_ts, lg.last_ts, CAST(epoch(lg.last_ts) - epoch(lg.first_ts) AS BIGINT) AS duration_s
FROM s LEFT JOIN lg USING (run_id)
"""
