"""DuckDB SQL reference implementation of the cleaning, merging and reporting rules, used to test the Spark output.

Each query is a single composable ``SELECT``; the query builders take their input as a ``SELECT``.
"""

CLOCK_COLUMNS = "staff_name, staff_no, organisation_group, payroll_group, work_date, clockings, comment_text"
AUDIT_COLUMNS = "item_date, action_time, actor, action_name, from_value, to_value, subject_name, cascade_id"
IS_CHANGE = "action_name IN ('Add', 'Edit', 'Delete')"
PUNCH_PATTERN = "'([01][0-9]|2[0-3])[0-5][0-9]'"
CUTOFF = "DATE '2024-04-05'"


def parse_short_date(text: str) -> str:
    return f"try_strptime(regexp_extract({text}, '^[^0-9]*([0-9][0-9]?/[0-9][0-9]?/[0-9][0-9])$', 1), '%d/%m/%y')::DATE"


def parse_action_timestamp(text: str) -> str:
    pattern = "[0-9][0-9]? [A-Za-z]{3} [0-9]{4}, [0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%d %b %Y, %H:%M:%S') END"


def staff_id(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"try_cast(trim({text}, ' ') AS DECIMAL(38, 18))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {number} % 1 = 0 THEN try_cast({number} AS BIGINT) END"


def extract_subject_part(text: str, group: int) -> str:
    pattern = r"'^(.*) \[([0-9]+)\]$'"
    return f"CASE WHEN regexp_matches({text}, {pattern}) THEN regexp_extract({text}, {pattern}, {group}) END"


def normalize_name(text: str) -> str:
    return f"lower(regexp_replace(trim({text}, ' '), ' +', ' ', 'g'))"


def minute_of_day(punch: str) -> str:
    return f"(try_cast({punch} AS INT) // 100 * 60 + try_cast({punch} AS INT) % 100)"


def fiscal_start_year(day: str, starts: str = "4, 6") -> str:
    return f"(year({day}) - ({day} < make_date(year({day}), {starts}))::INT)"


def fiscal_year(day: str, starts: str = "4, 6") -> str:
    return f"({fiscal_start_year(day, starts)} || '-' || ({fiscal_start_year(day, starts)} + 1))"


def week_one_start(day: str, starts: str = "4, 6") -> str:
    year_start = f"make_date({fiscal_start_year(day, starts)}, {starts})"
    return f"({year_start} + ((12 - isodow({year_start})) % 7)::INT - 11)"


def fiscal_columns(day: str, starts: str = "4, 6") -> str:
    week = f"({day} - {week_one_start(day, starts)}) // 7 + 1"
    return f"{fiscal_year(day, starts)} AS financial_year, {week} AS week_number"


TYPED_AUDITS = f"""
SELECT * FROM (
    SELECT e.seq, e.export_id, {parse_short_date("e.item_date")} AS item_date,
           ({parse_action_timestamp("e.action_time")})::DATE AS action_time,
           actor, action_name, from_value, to_value,
           {extract_subject_part("subject", 1)} AS subject_name,
           try_cast({extract_subject_part("subject", 2)} AS BIGINT) AS cascade_id
    FROM audit_export e
) WHERE item_date >= {CUTOFF}
"""

TYPED_CLOCKINGS = rf"""
SELECT * FROM (
    SELECT e.seq, e.export_id, staff_name, {staff_id("e.staff_no")} AS staff_no,
           organisation_group, payroll_group, {parse_short_date("e.work_date")} AS work_date,
           replace(trim(regexp_replace(replace(e.clockings, chr(194), ''),
                                       '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '), ':', '') AS clockings,
           comment_text
    FROM clock_export e
) WHERE work_date >= {CUTOFF}
"""

STORED_AUDITS = f"SELECT seq, {AUDIT_COLUMNS} FROM audit_history"
STORED_CLOCKINGS = f"SELECT seq, {CLOCK_COLUMNS} FROM clock_history"

_APPENDED_SEQ = "seq::HUGEINT + (1::HUGEINT << 65)"
AUDITS_AFTER_LOAD = f"{STORED_AUDITS} UNION ALL SELECT {_APPENDED_SEQ}, {AUDIT_COLUMNS} FROM ({TYPED_AUDITS})"
CLOCKINGS_AFTER_LOAD = f"{STORED_CLOCKINGS} UNION ALL SELECT {_APPENDED_SEQ}, {CLOCK_COLUMNS} FROM ({TYPED_CLOCKINGS})"


def distinct_lines(values: str) -> str:
    deduplicated = f"list_filter({values}, lambda v, i: list_position({values}, v) = i)"
    return f"coalesce(array_to_string({deduplicated}, chr(10)), '')"


def merged_clockings(source_query: str) -> str:
    return f"""
    SELECT person.staff_name, staff_no, person.organisation_group, person.payroll_group, work_date,
           {distinct_lines("punch_lists")} AS clockings, comment_text
    FROM (
        SELECT staff_no, work_date,
               coalesce(first(r ORDER BY seq) FILTER (staff_name <> ''), last(r ORDER BY seq)) AS person,
               list(clockings ORDER BY seq) FILTER (clockings <> '') AS punch_lists,
               coalesce(string_agg(nullif(comment_text, ''), chr(10) ORDER BY seq), '') AS comment_text
        FROM (SELECT min(seq) AS seq, {CLOCK_COLUMNS} FROM ({source_query}) GROUP BY ALL) r
        GROUP BY staff_no, work_date
    )"""


_CHANGE_COLUMNS = ("action_name", "from_value", "to_value")
CHANGE_LISTS = ", ".join(
    f"list({name} ORDER BY action_time DESC NULLS LAST, seq) FILTER ({name} <> 'null') AS {name}s"
    for name in _CHANGE_COLUMNS
)
CHANGE_LINES = ", ".join(
    f"coalesce(nullif({distinct_lines(name + 's')}, ''), 'null') AS {name}"
    for name in _CHANGE_COLUMNS
)


def merged_audits(source_query: str) -> str:
    return f"""
    SELECT item_date, newest::TIMESTAMP AS action_time, actor, {CHANGE_LINES},
           {fiscal_columns("item_date")}, subject_name, cascade_id
    FROM (
        SELECT item_date, coalesce(actor, 'null') AS actor, coalesce(subject_name, 'null') AS subject_name,
               cascade_id, max(action_time) AS newest, {CHANGE_LISTS}
        FROM ({source_query})
        WHERE item_date IS NOT NULL AND cascade_id IS NOT NULL
        GROUP BY 1, 2, 3, 4
    )"""


def report(audits: str, clockings: str) -> str:
    return f"""
    SELECT DISTINCT days.*, action_time, actor, action_name, from_value, to_value,
           financial_year, week_number, lm_path
    FROM ({merged_clockings(clockings)}) days
    JOIN ({merged_audits(audits)}) ON item_date = work_date AND cascade_id = staff_no
    LEFT JOIN manager_paths ON employee_id = staff_no::VARCHAR"""


CURRENT_VERSIONS = f"""
SELECT *, list_filter(string_split(clockings, ' '), lambda p: regexp_full_match(p, {PUNCH_PATTERN})) AS punches
FROM clock_history
WHERE staff_no IS NOT NULL AND work_date IS NOT NULL AND clockings <> ''
QUALIFY row_number() OVER (PARTITION BY staff_no, work_date ORDER BY seq DESC) = 1
"""

# One row per valid punch in a current version, with its position, its timestamp and the previous punch's timestamp.
PUNCH_TIMES = f"""
SELECT *, lag(punched_at) OVER (PARTITION BY seq ORDER BY place) AS previous_at
FROM (
    SELECT *, work_date + to_minutes(minute_no + 1440 * count(rolls_over) OVER (PARTITION BY seq ORDER BY place))
              AS punched_at
    FROM (
        SELECT *, nullif(minute_no < lag(minute_no) OVER (PARTITION BY seq ORDER BY place), false) AS rolls_over
        FROM (
            SELECT seq, staff_no, work_date, organisation_group, payroll_group, len(punches) AS punch_count,
                   generate_subscripts(punches, 1) AS place,
                   unnest(list_transform(punches, lambda p: {minute_of_day("p")})) AS minute_no
            FROM ({CURRENT_VERSIONS})
        )
    )
)
"""

WORKED_DAYS = f"""
SELECT staff_no, work_date, payroll_group, punch_count, min(punched_at) AS first_punch, max(punched_at) AS last_punch,
       sum(if(place % 2 = 0, date_diff('minute', previous_at, punched_at), 0))::BIGINT AS worked_minutes,
       sum(if(place % 2 = 1 AND place BETWEEN 2 AND punch_count - 1,
              date_diff('minute', previous_at, punched_at), 0))::BIGINT AS break_minutes
FROM ({PUNCH_TIMES})
GROUP BY ALL
"""
