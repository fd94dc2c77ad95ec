"""DuckDB batch queries equivalent to each stream's output after it has processed all available data."""

from shiftledger.operators.sql import (
    IS_CHANGE,
    TYPED_AUDITS,
    TYPED_CLOCKINGS,
    parse_action_timestamp,
    merged_audits,
    merged_clockings,
)
from shiftledger.plans.sql import INGEST_AUDITS, INGEST_CLOCKINGS, REPORT_AFTER_LOAD

STREAM_INGEST_AUDITS = f"SELECT * EXCLUDE (is_new) FROM ({INGEST_AUDITS}) WHERE is_new"

STREAM_INGEST_CLOCKINGS = (
    f"SELECT * EXCLUDE (is_new) FROM ({INGEST_CLOCKINGS}) WHERE is_new"
)

STREAM_CLOCK_DAYS = merged_clockings(TYPED_CLOCKINGS)

STREAM_AUDIT_GROUPS = merged_audits(TYPED_AUDITS)

STREAM_ATTENDANCE_REPORT = REPORT_AFTER_LOAD

STREAM_MISSING_PUNCH_ALERTS = f"""
SELECT *, count(*) OVER staff_day AS versions
FROM (
    SELECT staff_no, work_date, clockings, min(seq) AS seq
    FROM ({TYPED_CLOCKINGS}) WHERE staff_no IS NOT NULL AND clockings <> '' GROUP BY ALL
)
WINDOW staff_day AS (PARTITION BY staff_no, work_date)
QUALIFY seq = max(seq) OVER staff_day AND len(regexp_extract_all(clockings, '[^ ]+')) % 2 = 1
"""

_TIMED_ACTIONS = f"""
SELECT *, {parse_action_timestamp("action_time")} AS acted_at
FROM (SELECT DISTINCT * EXCLUDE (seq, export_id) FROM audit_export)
WHERE acted_at IS NOT NULL
"""

STREAM_HOURLY_ACTIONS = f"""
SELECT date_trunc('hour', acted_at) AS hour_start, action_name, count(*) AS actions,
       min(acted_at) AS first_action, max(acted_at) AS last_action
FROM ({_TIMED_ACTIONS})
GROUP BY ALL
"""

STREAM_ACTOR_SESSIONS = f"""
WITH pauses AS (
    SELECT *, date_diff('second', lag(acted_at) OVER (PARTITION BY actor ORDER BY acted_at), acted_at) AS pause
    FROM ({_TIMED_ACTIONS}) WHERE actor <> ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY actor ORDER BY acted_at) AS session_no FROM pauses
)
SELECT actor, min(acted_at) AS session_start, max(acted_at) AS session_end, count(*) AS actions,
       count(*) FILTER ({IS_CHANGE}) AS changes
FROM numbered
GROUP BY actor, session_no
"""
