"""DuckDB reference queries over the input tables. Tests compare their results with the batch jobs' output."""

from shiftledger.operators.sql import (
    AUDIT_COLUMNS,
    CLOCK_COLUMNS,
    CUTOFF,
    AUDITS_AFTER_LOAD,
    CLOCKINGS_AFTER_LOAD,
    STORED_AUDITS,
    STORED_CLOCKINGS,
    TYPED_AUDITS,
    TYPED_CLOCKINGS,
    parse_action_timestamp,
    fiscal_columns,
    fiscal_year,
    merged_audits,
    merged_clockings,
    report,
    parse_short_date,
    staff_id,
    extract_subject_part,
    week_one_start,
)

DATED_AUDIT_COLUMNS = (
    f"item_date, action_time, actor, action_name, from_value, to_value, {fiscal_columns('item_date')}, "
    "subject_name, cascade_id"
)

CLEAN_AUDIT_EXPORT = (
    f"SELECT min(seq) AS seq, {DATED_AUDIT_COLUMNS} FROM ({TYPED_AUDITS}) GROUP BY ALL"
)

CLEAN_CLOCK_EXPORT = f"SELECT seq, {CLOCK_COLUMNS} FROM ({TYPED_CLOCKINGS})"

QUARANTINE_EXPORT_ROWS = f"""
WITH cells AS (
    SELECT 'audit' AS kind, seq, export_id, item_date AS day_text, subject AS id_text,
           try_cast({extract_subject_part("subject", 2)} AS BIGINT) AS id,
           action_time AS time_text, {parse_action_timestamp("action_time")} IS NULL AS lost_time
    FROM audit_export
    UNION ALL
    SELECT 'clock', seq, export_id, work_date, staff_no, {staff_id("staff_no")}, NULL, false FROM clock_export
), judged AS (
    SELECT *, CASE WHEN NOT regexp_matches(coalesce(day_text, ''), '[0-9]') THEN 'missing_date'
                   WHEN {parse_short_date("day_text")} IS NULL THEN 'malformed_date'
                   WHEN {parse_short_date("day_text")} < {CUTOFF} THEN 'before_cutoff' END AS problem
    FROM cells
)
SELECT kind, seq, problem AS reason, export_id, true AS dropped, day_text AS raw_value
FROM judged WHERE problem IS NOT NULL
UNION ALL
SELECT kind, seq, 'no_action_time', export_id, false, time_text FROM judged WHERE problem IS NULL AND lost_time
UNION ALL
SELECT kind, seq, 'no_staff_id', export_id, false, id_text FROM judged WHERE problem IS NULL AND id IS NULL
"""

PROFILE_EXPORT_COLUMNS = """
SELECT kind, export_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell)) AS max_length, count(*) FILTER (contains(cell, chr(194))) AS damaged_count
FROM (
    SELECT 'audit' AS kind, * FROM audit_export
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, export_id))))
    UNION ALL
    SELECT 'clock', * FROM clock_export
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, export_id))))
)
GROUP BY ALL
"""

FISCAL_CALENDAR = f"""
SELECT d AS work_date, strftime(d, '%Y-%m-%d') AS iso_date, {fiscal_year("d")} AS financial_year,
       {week_one_start("d")} AS week_one_start, (d - {week_one_start("d")}) // 7 + 1 AS week_number
FROM (SELECT item_date AS d FROM audit_history UNION SELECT {parse_short_date("item_date")} FROM audit_export)
WHERE d IS NOT NULL
"""

SELECT_EXPORTS = """
SELECT file_id, kind, file_name, row_number() OVER (PARTITION BY kind ORDER BY file_name, file_id) AS file_no,
       file_no = 1 AS is_first, octet_length(file_bytes) AS size_bytes
FROM (SELECT *, unnest(['audit', 'clock']) AS kind FROM landing_files)
WHERE folder_name = 'exports' AND NOT trashed AND contains(file_name, '__' || kind || '__')
"""

DEDUP_HISTORY_TABLES = f"""
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed, dropped_row_num
FROM (
    SELECT 'audit_history' AS table_name, count(*) AS rows_before,
           count(DISTINCT ({AUDIT_COLUMNS})) AS rows_after, false AS dropped_row_num
    FROM audit_history
    UNION ALL
    SELECT 'clock_history', count(*), count(DISTINCT ({CLOCK_COLUMNS})), true FROM clock_history
)
"""

ARCHIVE_CLOSED_YEARS = f"""
SELECT table_name, {fiscal_year("d")} AS financial_year, if(d >= DATE '2025-04-06', 'live', 'archive') AS destination,
       count(*) AS row_count, min(d) AS first_day, max(d) AS last_day
FROM (
    SELECT 'audit_history' AS table_name, item_date AS d FROM audit_history
    UNION ALL
    SELECT 'clock_history', work_date FROM clock_history
)
GROUP BY ALL
"""

SCAN_BATCH_DAYS = f"SELECT * FROM audit_history WHERE action_time IN (SELECT action_time FROM ({TYPED_AUDITS}))"

KEEP_LATEST_AUDITS = """
SELECT *, count(*) OVER same_action - 1 AS superseded
FROM audit_history
WINDOW same_action AS (PARTITION BY item_date, actor, action_name, from_value, to_value, subject_name, cascade_id)
QUALIFY row_number() OVER (same_action ORDER BY action_time DESC NULLS LAST, seq) = 1
"""

DEDUP_BY_FINGERPRINT = f"""
SELECT min(seq) AS seq, to_json(struct_pack({AUDIT_COLUMNS}))::VARCHAR AS fingerprint, count(*) AS copies
FROM audit_history
GROUP BY ALL
"""

AUDITS_NEWEST_FIRST = """
SELECT seq, action_time, row_number() OVER (ORDER BY seq) - 1 AS scan_position,
       row_number() OVER (ORDER BY action_time DESC NULLS LAST, seq) AS sort_position
FROM audit_history
"""


def _load_sql(
    columns: str, output_columns: str, history_table: str, batch_sql: str
) -> str:
    return f"""
    SELECT {output_columns}, bool_and(arrived) AS is_new
    FROM (SELECT {columns}, false AS arrived FROM {history_table} UNION ALL SELECT {columns}, true FROM ({batch_sql}))
    GROUP BY ALL"""


INGEST_AUDITS = _load_sql(
    AUDIT_COLUMNS, DATED_AUDIT_COLUMNS, "audit_history", TYPED_AUDITS
)

INGEST_CLOCKINGS = _load_sql(
    CLOCK_COLUMNS, CLOCK_COLUMNS, "clock_history", TYPED_CLOCKINGS
)

UNSEEN_CLOCKINGS = f"""
SELECT seq, {CLOCK_COLUMNS},
       EXISTS (FROM clock_history h WHERE h.staff_no = b.staff_no AND h.work_date = b.work_date) AS known_day
FROM ({TYPED_CLOCKINGS}) b
WHERE to_json(struct_pack({CLOCK_COLUMNS})) NOT IN (SELECT to_json(struct_pack({CLOCK_COLUMNS})) FROM clock_history)
"""


def _ledger(kind: str, day_col: str, columns: str, batch_sql: str) -> str:
    return f"""
    WITH exports AS (
        SELECT export_id, count(*) AS rows_read,
               count(*) FILTER (regexp_matches({day_col}, '[0-9]') AND {parse_short_date(day_col)} IS NULL) AS malformed_rows
        FROM {kind}_export GROUP BY ALL
    ), kept AS (
        SELECT * FROM ({batch_sql}) WHERE export_id IN (SELECT export_id FROM exports WHERE malformed_rows = 0)
    ), credited AS (
        SELECT min(export_id) AS export_id
        FROM (SELECT export_id, {columns} FROM kept UNION ALL SELECT NULL, {columns} FROM {kind}_history)
        GROUP BY {columns} HAVING count(export_id) = count(*)
    )
    SELECT '{kind}' AS kind, export_id, if(malformed_rows = 0, 'loaded', 'refused') AS status,
           rows_read, malformed_rows,
           (SELECT count(*) FROM kept WHERE kept.export_id = exports.export_id) AS rows_kept,
           (SELECT count(*) FROM credited WHERE credited.export_id = exports.export_id) AS rows_appended
    FROM exports"""


REPLAY_EXPORTS = f"""
({_ledger("audit", "item_date", AUDIT_COLUMNS, TYPED_AUDITS)})
UNION ALL
({_ledger("clock", "work_date", CLOCK_COLUMNS, TYPED_CLOCKINGS)})
"""

CONSOLIDATE_CLOCKINGS = merged_clockings(STORED_CLOCKINGS)

CONSOLIDATE_AUDITS = merged_audits(STORED_AUDITS)

ATTENDANCE_REPORT = report(STORED_AUDITS, STORED_CLOCKINGS)

REPORT_AFTER_LOAD = report(AUDITS_AFTER_LOAD, CLOCKINGS_AFTER_LOAD)

FIRST_RUN_FROM_EXPORTS = report(TYPED_AUDITS, TYPED_CLOCKINGS)

PUBLISH_REPORT_EXTRACTS = f"""
SELECT * REPLACE (strftime(work_date, '%Y-%m-%d') AS work_date, strftime(action_time, '%Y-%m-%d') AS action_time)
FROM ({ATTENDANCE_REPORT})
"""

REPORT_ROLLUP_BY_FISCAL_WEEK = f"""
SELECT CASE grouping(financial_year, week_number, organisation_group)
           WHEN 0 THEN 'group' WHEN 1 THEN 'week' WHEN 3 THEN 'year' ELSE 'total' END AS rollup_level,
       financial_year, week_number, organisation_group, count(*) AS report_rows,
       count(DISTINCT (staff_no, work_date)) AS staff_days, count(DISTINCT staff_no) AS staff_count,
       count(DISTINCT nullif(actor, 'null')) AS actor_count
FROM ({ATTENDANCE_REPORT})
GROUP BY ROLLUP (financial_year, week_number, organisation_group)
HAVING count(*) > 0
"""


def _upsert_sql(old_sql: str, new_sql: str, *keys: str) -> str:
    match_condition = " AND ".join(
        f"earlier.{key} IS NOT DISTINCT FROM changed.{key}" for key in keys
    )
    return f"""
    WITH earlier AS ({old_sql}), changed AS (({new_sql}) EXCEPT FROM earlier)
    SELECT *, if(EXISTS (FROM earlier WHERE {match_condition}), 'updated', 'inserted') AS change_type FROM changed"""


UPSERT_CLOCK_DAYS = _upsert_sql(
    CONSOLIDATE_CLOCKINGS,
    merged_clockings(CLOCKINGS_AFTER_LOAD),
    "staff_no",
    "work_date",
)

UPSERT_AUDIT_GROUPS = _upsert_sql(
    CONSOLIDATE_AUDITS,
    merged_audits(AUDITS_AFTER_LOAD),
    "item_date",
    "actor",
    "subject_name",
    "cascade_id",
)

REFRESH_REPORT_CHANGES = f"""
WITH earlier AS ({ATTENDANCE_REPORT}), later AS ({REPORT_AFTER_LOAD})
SELECT *, 'removed' AS change_type FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
"""


def _outdated_days_sql(
    table: str, day_col: str, stored_sql: str, expected_sql: str
) -> str:
    return f"""
    WITH kept AS ({stored_sql}), wanted AS ({expected_sql})
    SELECT DISTINCT '{table}' AS table_name, changed.{day_col} AS work_date,
           (SELECT count(*) FROM kept WHERE kept.{day_col} = changed.{day_col}) AS stored_rows,
           (SELECT count(*) FROM wanted WHERE wanted.{day_col} = changed.{day_col}) AS expected_rows
    FROM ((FROM kept EXCEPT FROM wanted) UNION ALL (FROM wanted EXCEPT FROM kept)) changed"""


DAYS_OUTDATED_BY_LOAD = f"""
({_outdated_days_sql("audits_cleaned", "item_date", CONSOLIDATE_AUDITS, merged_audits(AUDITS_AFTER_LOAD))})
UNION ALL
({_outdated_days_sql("clockings_cleaned", "work_date", CONSOLIDATE_CLOCKINGS, merged_clockings(CLOCKINGS_AFTER_LOAD))})
UNION ALL
({_outdated_days_sql("joined", "work_date", ATTENDANCE_REPORT, REPORT_AFTER_LOAD)})
"""


def _load_sql(
    stored_sql: str, batch_sql: str, columns: str, export_filter: str = "true"
) -> str:
    """Build SQL for the stored rows followed by the rows matching ``export_filter``, sequenced by export."""
    seq_expr = "row_number() OVER (ORDER BY export_id, seq) + (1::HUGEINT << 65)"
    return f"{stored_sql} UNION ALL SELECT {seq_expr}, {columns} FROM ({batch_sql}) WHERE {export_filter}"


def _report_for_exports_sql(export_filter: str) -> str:
    audits_sql = _load_sql(STORED_AUDITS, TYPED_AUDITS, AUDIT_COLUMNS, export_filter)
    return report(
        audits_sql,
        _load_sql(STORED_CLOCKINGS, TYPED_CLOCKINGS, CLOCK_COLUMNS, export_filter),
    )


REPORT_AS_OF = f"""
WITH earlier AS ({_report_for_exports_sql("export_id <= 600000")}), latest AS ({_report_for_exports_sql("true")})
SELECT *, true AS still_current FROM (FROM earlier INTERSECT FROM latest)
UNION ALL
SELECT *, false FROM (FROM earlier EXCEPT FROM latest)
"""


def _withdrawal_sql(
    kind: str, staff_id_col: str, day_col: str, columns: str, batch_sql: str
) -> str:
    return f"""
    WITH refused AS (SELECT export_id FROM ({_ledger(kind, day_col, columns, batch_sql)}) WHERE status = 'refused'),
    arrivals AS (
        SELECT {columns}, struct_pack(export_id, seq) AS arrival, export_id IN (FROM refused) AS faulty FROM ({batch_sql})
        UNION ALL
        SELECT {columns}, NULL, NULL FROM {kind}_history
    ),
    new_rows AS (
        SELECT {columns}, min(arrival) AS brought, min(arrival) FILTER (NOT faulty) AS kept
        FROM arrivals GROUP BY ALL HAVING count(*) = count(faulty)
    )
    SELECT '{kind}' AS kind, brought.seq, brought.export_id, {staff_id_col} AS staff_no, {day_col} AS work_date,
           if(kept IS NULL, 'removed', 'kept') AS outcome, kept.seq AS kept_seq, kept.export_id AS kept_export_id
    FROM new_rows WHERE brought IS DISTINCT FROM kept"""


WITHDRAW_EXPORTS = f"""
({_withdrawal_sql("audit", "cascade_id", "item_date", AUDIT_COLUMNS, TYPED_AUDITS)})
UNION ALL
({_withdrawal_sql("clock", "staff_no", "work_date", CLOCK_COLUMNS, TYPED_CLOCKINGS)})
"""

# The query and staff id column for each of the five tables in a store built from the two histories alone.
_MAIN_TABLES = {
    "audits": (
        f"SELECT DISTINCT {DATED_AUDIT_COLUMNS} FROM audit_history",
        "cascade_id",
    ),
    "clockings": (f"SELECT DISTINCT {CLOCK_COLUMNS} FROM clock_history", "staff_no"),
    "audits_cleaned": (CONSOLIDATE_AUDITS, "cascade_id"),
    "clockings_cleaned": (CONSOLIDATE_CLOCKINGS, "staff_no"),
    "joined": (ATTENDANCE_REPORT, "staff_no"),
}


def _data_dictionary_sql(table: str, query: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name,
           replace(replace(lower(entry.kind), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type,
           entry.total AS row_count, entry.total - entry.filled AS null_count, entry.different AS distinct_count
    FROM (
        UNPIVOT (
            SELECT struct_pack(kind := typeof(min(COLUMNS(*))), total := count(*), filled := count(COLUMNS(*)),
                               different := count(DISTINCT COLUMNS(*)))
            FROM ({query})
        ) ON COLUMNS(*) INTO NAME column_name VALUE entry
    )"""


PUBLISH_NAMED_TABLES = " UNION ALL ".join(
    _data_dictionary_sql(table, query) for table, (query, _) in _MAIN_TABLES.items()
)

_ROWS_BY_PERSON = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {staff_id_col} AS staff_no FROM ({query})"
    for table, (query, staff_id_col) in _MAIN_TABLES.items()
)

ERASE_LEAVERS = f"""
WITH people AS (
    SELECT staff_no, max(work_date) AS last_day
    FROM (SELECT staff_no, work_date FROM clock_history UNION ALL SELECT cascade_id, item_date FROM audit_history)
    GROUP BY staff_no
)
SELECT table_name, staff_no, last_day, count(*) AS rows_before,
       if(last_day < DATE '2024-10-06', 0, count(*)) AS rows_after
FROM ({_ROWS_BY_PERSON}) LEFT JOIN people USING (staff_no)
GROUP BY table_name, staff_no, last_day
"""

CHANGE_FISCAL_YEAR_START = f"""
SELECT table_name, {fiscal_columns("item_date", "10, 1")},
       count(*) AS row_count, min(item_date) AS first_day, max(item_date) AS last_day
FROM (
    SELECT 'audits' AS table_name, item_date FROM (SELECT DISTINCT {AUDIT_COLUMNS} FROM ({AUDITS_AFTER_LOAD}))
    UNION ALL
    SELECT 'audits_cleaned', item_date FROM ({merged_audits(AUDITS_AFTER_LOAD)})
    UNION ALL
    SELECT 'joined', work_date FROM ({REPORT_AFTER_LOAD})
)
GROUP BY ALL
"""

_TIMED_AUDITS = f"""
SELECT typed.* REPLACE ({parse_action_timestamp("audit_export.action_time")} AS action_time)
FROM ({TYPED_AUDITS}) typed JOIN audit_export USING (seq)
"""

CONSOLIDATE_TIMED_AUDITS = f"""
SELECT * FROM ({merged_audits(_TIMED_AUDITS)})
JOIN (
    SELECT item_date, coalesce(actor, 'null') AS actor, coalesce(subject_name, 'null') AS subject_name, cascade_id,
           min(export_id) AS first_id
    FROM ({TYPED_AUDITS}) GROUP BY ALL
) USING (item_date, actor, subject_name, cascade_id)
"""
