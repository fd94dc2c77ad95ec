"""DuckDB SQL reference implementations of the analyses, using self-joins and recursion. Tests compare Spark to them."""

from shiftledger.operators.sql import (
    AUDIT_COLUMNS,
    CLOCK_COLUMNS,
    CURRENT_VERSIONS,
    IS_CHANGE,
    PUNCH_PATTERN,
    PUNCH_TIMES,
    WORKED_DAYS,
    normalize_name,
    distinct_lines,
    fiscal_columns,
    fiscal_year,
    minute_of_day,
    fiscal_start_year,
)
from shiftledger.plans.sql import UNSEEN_CLOCKINGS

_DISTINCT_AUDITS = (
    f"SELECT min(seq) AS seq, {AUDIT_COLUMNS} FROM audit_history GROUP BY ALL"
)
_HAS_AUDITED_DAY = "cascade_id IS NOT NULL AND item_date IS NOT NULL"
_HAS_STAFF_DAY = "staff_no IS NOT NULL AND work_date IS NOT NULL"
_DAY_WAS_CHANGED = f"EXISTS (FROM audit_history WHERE {IS_CHANGE} AND cascade_id = staff_no AND item_date = work_date)"
_RECORDED_NAMES = """
SELECT * FROM (
    SELECT staff_no, staff_name AS name FROM clock_history
    UNION ALL
    SELECT cascade_id, subject_name FROM audit_history
) WHERE staff_no IS NOT NULL
"""

DAILY_WORKED_MINUTES = f"SELECT * EXCLUDE (payroll_group) FROM ({WORKED_DAYS})"

WEEKLY_PAYROLL_HOURS = f"""
SELECT staff_no, {fiscal_columns("work_date")}, sum(d.worked_minutes)::BIGINT AS worked_minutes,
       greatest(sum(d.worked_minutes) - 2400, 0)::BIGINT AS overtime_minutes,
       count(*) AS days_clocked, count(*) FILTER (punch_count % 2 = 1) AS incomplete_days
FROM ({WORKED_DAYS}) d
GROUP BY ALL
"""

_MINUTES_PER_PUNCHED_DAY = f"""
SELECT staff_no, work_date, coalesce(worked_minutes, 0) AS minutes
FROM ({CURRENT_VERSIONS}) LEFT JOIN ({WORKED_DAYS}) USING (staff_no, work_date)
"""

PAYROLL_ADJUSTMENTS = f"""
WITH corrections AS (SELECT min(seq) AS seq, {CLOCK_COLUMNS} FROM ({UNSEEN_CLOCKINGS}) GROUP BY ALL)
SELECT staff_no, {fiscal_columns("work_date")}, count(*) AS days_altered,
       sum(paid.minutes)::BIGINT AS minutes_before, sum(due.minutes)::BIGINT AS minutes_after,
       sum(due.minutes - paid.minutes)::BIGINT AS minutes_owed
FROM ({_MINUTES_PER_PUNCHED_DAY}) paid
JOIN (WITH clock_history AS (FROM corrections) {_MINUTES_PER_PUNCHED_DAY}) due USING (staff_no, work_date)
WHERE paid.minutes <> due.minutes
GROUP BY ALL
"""

SUSPECTED_MISSING_DAYS = f"""
WITH counted AS (
    SELECT organisation_group, work_date AS counted_day, count(DISTINCT staff_no) AS staff
    FROM clock_history WHERE {_HAS_STAFF_DAY} AND organisation_group IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT organisation_group, last_week.counted_day + 7 AS work_date, min(earlier.staff) AS usual_staff
    FROM counted last_week JOIN counted earlier USING (organisation_group)
    WHERE last_week.counted_day - earlier.counted_day IN (0, 7, 14, 21)
    GROUP BY ALL HAVING count(*) = 4
)
SELECT e.organisation_group, work_date, coalesce(staff, 0) AS staff_count, usual_staff
FROM expected e LEFT JOIN counted c ON c.organisation_group = e.organisation_group AND counted_day = work_date
QUALIFY work_date <= max(work_date) FILTER (2 * coalesce(staff, 0) >= usual_staff) OVER ()
    AND usual_staff >= 3 AND 2 * staff_count < usual_staff
"""

ROLLING_WEEKLY_HOURS = f"""
WITH weeks AS (
    SELECT staff_no, date_trunc('week', work_date)::DATE AS week_start, sum(worked_minutes)::BIGINT AS worked_minutes
    FROM ({WORKED_DAYS}) GROUP BY ALL
), periods AS (
    SELECT w.*, least((w.week_start - min(e.week_start)) // 7 + 1, 17) AS period_weeks,
           sum(if(w.week_start - e.week_start < 17 * 7, e.worked_minutes, 0))::BIGINT AS period_minutes
    FROM weeks w JOIN weeks e ON e.staff_no = w.staff_no AND e.week_start <= w.week_start
    GROUP BY w.staff_no, w.week_start, w.worked_minutes
)
SELECT *, period_minutes / period_weeks AS average_minutes, period_minutes > 2880 * period_weeks AS over_limit
FROM periods
"""

_WORKED_HOURS = f"""
SELECT *, date_diff('minute', greatest(previous_at, hour_start), least(punched_at, hour_start + INTERVAL 1 HOUR))
          AS overlap
FROM (
    SELECT *, unnest(range(date_trunc('hour', previous_at), punched_at, INTERVAL 1 HOUR)) AS hour_start
    FROM ({PUNCH_TIMES}) WHERE place % 2 = 0 AND punched_at > previous_at
)
"""

HOURLY_STAFFING = f"""
SELECT organisation_group, hour_start, count(DISTINCT staff_no) AS staff_count, sum(overlap)::BIGINT AS staff_minutes
FROM ({_WORKED_HOURS})
GROUP BY ALL
"""

UNSOCIAL_HOURS = f"""
SELECT staff_no, {fiscal_columns("work_date")}, sum(overlap)::BIGINT AS worked_minutes,
       sum(if(hour(hour_start) BETWEEN 6 AND 22, 0, overlap))::BIGINT AS night_minutes,
       sum(if(isodow(hour_start) >= 6, overlap, 0))::BIGINT AS weekend_minutes
FROM ({_WORKED_HOURS})
GROUP BY ALL
HAVING night_minutes + weekend_minutes > 0
"""

MISSED_BREAKS = f"""
SELECT staff_no, work_date, sum(if(place % 2 = 0, step, 0))::BIGINT AS worked_minutes,
       coalesce(max(step) FILTER (place % 2 = 1), 0) AS longest_break
FROM (SELECT *, date_diff('minute', previous_at, punched_at) AS step FROM ({PUNCH_TIMES}) WHERE punch_count % 2 = 0)
GROUP BY staff_no, work_date
HAVING worked_minutes > 360
QUALIFY longest_break < 20 AND sum(if(longest_break < 20, -1, 1)) OVER (PARTITION BY staff_no) > 0
"""

ABSENCE_SCORES = f"""
WITH days AS (
    SELECT staff_no, work_date, {fiscal_year("work_date")} AS financial_year, max(nullif(clockings, '')) AS punched
    FROM clock_history WHERE {_HAS_STAFF_DAY} GROUP BY ALL
), absences AS (
    SELECT *, count(punched) OVER (PARTITION BY staff_no ORDER BY work_date) AS days_attended_before
    FROM days QUALIFY punched IS NULL
)
SELECT staff_no, financial_year, count(DISTINCT days_attended_before) AS spells, count(*) AS absent_days,
       spells * spells * absent_days AS score
FROM absences
GROUP BY staff_no, financial_year
"""

SHORT_REST_GAPS = f"""
SELECT staff_no, work_date, lag(work_date) OVER person AS previous_work_date,
       date_diff('minute', lag(last_punch) OVER person, first_punch) AS rest_minutes
FROM ({WORKED_DAYS})
WINDOW person AS (PARTITION BY staff_no ORDER BY work_date)
QUALIFY lag(punch_count) OVER person % 2 = 0 AND rest_minutes < 660
"""

ATTENDANCE_STREAKS = f"""
WITH gaps AS (
    SELECT *, work_date - lag(work_date) OVER (PARTITION BY staff_no ORDER BY work_date) - 1 AS days_off
    FROM (SELECT DISTINCT staff_no, work_date FROM clock_history WHERE {_HAS_STAFF_DAY} AND clockings <> '')
), runs AS (
    SELECT *, count(nullif(days_off, 0)) OVER (PARTITION BY staff_no ORDER BY work_date) AS run FROM gaps
)
SELECT staff_no, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS streak_days,
       max(nullif(days_off, 0)) AS days_off_before
FROM runs
GROUP BY staff_no, run
"""

PUNCH_EXCEPTIONS = f"""
WITH doubled AS (
    SELECT seq, count(*) AS doubles FROM ({PUNCH_TIMES})
    WHERE date_diff('minute', previous_at, punched_at) <= 1 GROUP BY seq
), problems AS (
    SELECT staff_no, work_date, unnest(['invalid_piece', 'unpaired', 'double_punch']) AS problem,
           unnest([len(regexp_extract_all(clockings, '[^ ]+')) - len(punches), len(punches) % 2, doubles])
               AS occurrences,
           seq, clockings
    FROM ({CURRENT_VERSIONS}) LEFT JOIN doubled USING (seq)
)
SELECT * FROM problems WHERE occurrences > 0
"""

UNAUDITED_PUNCH_REMOVALS = f"""
WITH listed AS (
    SELECT DISTINCT staff_no, work_date, unnest(string_split(clockings, ' ')) AS punch FROM clock_history
), removed AS (
    SELECT staff_no, work_date, punch, NOT EXISTS (
        FROM audit_history WHERE cascade_id = listed.staff_no AND item_date = listed.work_date
                             AND action_name IN ('Edit', 'Delete') AND from_value = punch) AS unaudited
    FROM listed JOIN ({CURRENT_VERSIONS}) USING (staff_no, work_date)
    WHERE regexp_full_match(punch, {PUNCH_PATTERN}) AND NOT list_contains(punches, punch)
)
SELECT staff_no, work_date, count(*) AS removed_punches, count(*) FILTER (unaudited) AS unaudited_punches,
       min(punch) FILTER (unaudited) AS lowest_unaudited
FROM removed
GROUP BY ALL
HAVING bool_or(unaudited)
"""

UNAPPLIED_CHANGES = f"""
WITH effects AS (
    SELECT *, from_value AS punch, 'not_removed' AS problem FROM audit_history WHERE action_name IN ('Edit', 'Delete')
    UNION ALL
    SELECT *, to_value, 'not_added' FROM audit_history WHERE action_name IN ('Edit', 'Add')
), latest AS (
    SELECT * FROM effects WHERE regexp_full_match(punch, {PUNCH_PATTERN})
    QUALIFY row_number() OVER (
        PARTITION BY cascade_id, item_date, punch ORDER BY action_time DESC NULLS LAST, seq DESC, problem) = 1
)
SELECT staff_no, work_date, punch, problem, latest.seq AS change_seq
FROM latest JOIN ({CURRENT_VERSIONS}) ON staff_no = cascade_id AND work_date = item_date
WHERE list_contains(punches, punch) = (problem = 'not_removed')
"""

MATCHING_PUNCH_PAIRS = """
SELECT a.staff_no AS staff_a, b.staff_no AS staff_b, count(DISTINCT work_date) AS matching_days,
       min(work_date) AS first_day, max(work_date) AS last_day
FROM clock_history a JOIN clock_history b USING (work_date, organisation_group, clockings)
WHERE a.staff_no < b.staff_no AND contains(clockings, ' ')
GROUP BY ALL
HAVING matching_days >= 5
"""

ACTOR_WEEKLY_ACTIVITY = f"""
SELECT actor, {fiscal_columns("item_date")},
       count(*) FILTER (action_name = 'Add') AS adds, count(*) FILTER (action_name = 'Edit') AS edits,
       count(*) FILTER (action_name = 'Delete') AS deletes, count(*) FILTER (action_name = 'Approve') AS approvals,
       count(*) FILTER (coalesce(action_name, '') NOT IN ('Add', 'Edit', 'Delete', 'Approve')) AS other_actions,
       count(DISTINCT cascade_id) AS staff_count,
       count(*) FILTER ({IS_CHANGE} AND subject_name = actor) AS own_changes
FROM ({_DISTINCT_AUDITS})
WHERE item_date IS NOT NULL
GROUP BY ALL
"""

EDIT_DELAY_BY_WEEK = f"""
SELECT week_start, action_name, len(delays) AS changes, list_avg(delays) AS mean_days,
       delays[(len(delays) + 1) // 2] AS median_days, delays[(9 * len(delays) + 9) // 10] AS p90_days,
       delays[-1] AS max_days, len(list_filter(delays, lambda d: d > 7)) AS over_a_week
FROM (
    SELECT date_trunc('week', item_date)::DATE AS week_start, action_name,
           list_sort(list(action_time - item_date)) AS delays
    FROM ({_DISTINCT_AUDITS}) WHERE {IS_CHANGE} AND action_time - item_date IS NOT NULL GROUP BY ALL
)
"""

CHANGES_AFTER_YEAR_END = f"""
SELECT cascade_id, {fiscal_year("item_date")} AS financial_year, count(*) AS late_changes,
       count(DISTINCT item_date) AS work_days, count(DISTINCT actor) AS actor_count, max(days_late) AS max_days_late
FROM (SELECT *, action_time - make_date({fiscal_start_year("item_date")} + 1, 4, 5) AS days_late FROM ({_DISTINCT_AUDITS}))
WHERE {IS_CHANGE} AND cascade_id IS NOT NULL AND days_late > 0
GROUP BY ALL
"""

UNAPPROVED_CHANGES = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY cascade_id, item_date ORDER BY action_time NULLS FIRST, seq) AS place
    FROM audit_history WHERE {_HAS_AUDITED_DAY}
), marked AS (
    SELECT *, max(place) FILTER ({IS_CHANGE}) OVER staff_day AS last_change,
           max(place) FILTER (action_name = 'Approve') OVER staff_day AS last_approval
    FROM placed WINDOW staff_day AS (PARTITION BY cascade_id, item_date)
)
SELECT cascade_id, item_date, seq AS last_change_seq, actor AS last_actor, action_time AS last_change_day,
       if(last_approval IS NULL, 'never_approved', 'changed_after_approval') AS status
FROM marked
WHERE place = last_change AND place > coalesce(last_approval, 0)
"""

CONTESTED_STAFF_DAYS = f"""
SELECT cascade_id, item_date, actor_count, {distinct_lines("editors")} AS actors, days_open
FROM (
    SELECT cascade_id, item_date, count(DISTINCT actor) AS actor_count,
           list(actor ORDER BY action_time DESC NULLS LAST, seq) AS editors,
           max(action_time) - min(action_time) AS days_open
    FROM audit_history WHERE {IS_CHANGE} AND {_HAS_AUDITED_DAY} AND actor NOT IN ('', 'null') GROUP BY ALL
)
WHERE actor_count >= 2
"""

PUNCH_MINUTES_MOVED = f"""
WITH edits AS (
    SELECT DISTINCT * EXCLUDE (seq, action_time), {minute_of_day("to_value")} - {minute_of_day("from_value")} AS raw
    FROM audit_history
    WHERE action_name = 'Edit' AND item_date IS NOT NULL
      AND regexp_full_match(from_value, {PUNCH_PATTERN}) AND regexp_full_match(to_value, {PUNCH_PATTERN})
)
SELECT actor, date_trunc('month', item_date)::DATE AS month_start, count(*) AS edits,
       sum(if(moved < 0, -moved, 0))::BIGINT AS minutes_earlier, sum(if(moved > 0, moved, 0))::BIGINT AS minutes_later,
       max(abs(moved))::BIGINT AS largest_move
FROM (SELECT *, CASE WHEN raw > 719 THEN raw - 1440 WHEN raw < -720 THEN raw + 1440 ELSE raw END AS moved FROM edits)
GROUP BY ALL
"""

TOP_EDITED_STAFF = f"""
WITH days AS (
    SELECT DISTINCT organisation_group, staff_no, work_date, {_DAY_WAS_CHANGED} AS changed
    FROM clock_history WHERE {_HAS_STAFF_DAY} AND organisation_group IS NOT NULL
), staff AS (
    SELECT organisation_group, staff_no, count(*) FILTER (changed) AS changed_days, count(*) AS clocked_days
    FROM days GROUP BY ALL
)
SELECT organisation_group,
       row_number() OVER (PARTITION BY organisation_group ORDER BY changed_days DESC, staff_no) AS place,
       staff_no, changed_days, clocked_days
FROM staff
WHERE changed_days > 0
QUALIFY place <= 5
"""

REVERTED_EDITS = f"""
WITH edits AS (SELECT * FROM ({_DISTINCT_AUDITS}) WHERE action_name = 'Edit' AND from_value <> to_value)
SELECT later.seq, cascade_id, item_date, earlier.seq AS undone_seq, later.to_value AS restored_value,
       coalesce(later.actor = earlier.actor, false) AS same_actor
FROM edits later JOIN edits earlier USING (cascade_id, item_date)
WHERE earlier.seq < later.seq AND earlier.from_value = later.to_value AND earlier.to_value = later.from_value
QUALIFY earlier.seq = max(earlier.seq) OVER (PARTITION BY later.seq)
"""

TRACE_EDIT_CHAINS = f"""
WITH RECURSIVE edits AS (
    SELECT min(seq) AS seq, cascade_id, item_date, from_value, to_value FROM audit_history
    WHERE action_name = 'Edit' AND {_HAS_AUDITED_DAY} AND from_value IS NOT NULL AND to_value IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, (SELECT max(p.seq) FROM edits p WHERE p.cascade_id = e.cascade_id AND p.item_date = e.item_date
                                                AND p.to_value = e.from_value AND p.seq < e.seq) AS predecessor
    FROM edits e
), chains AS (
    SELECT seq, seq AS root_seq, from_value AS original_value, to_value, 1::BIGINT AS chain_length
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT linked.seq, root_seq, original_value, linked.to_value, chain_length + 1
    FROM linked JOIN chains ON predecessor = chains.seq
)
SELECT *, to_value = original_value AS back_to_original FROM chains
"""

MUTUAL_EDIT_RINGS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT actor AS person, subject_name AS other FROM audit_history
    WHERE {IS_CHANGE} AND actor <> '' AND subject_name <> '' AND actor <> subject_name
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.person, links.other FROM reach JOIN links ON reach.other = links.person
)
SELECT person, min(other) AS ring_id, count(*) AS ring_size, count(direct) AS members_changed
FROM (SELECT person, other FROM reach INTERSECT SELECT other, person FROM reach)
LEFT JOIN (SELECT *, true AS direct FROM links) USING (person, other)
GROUP BY person
"""

RECONCILE_STAFF_DAYS = """
WITH clocked AS (SELECT staff_no, work_date, count(*) AS clock_rows FROM clock_history GROUP BY ALL),
     audited AS (SELECT cascade_id AS staff_no, item_date AS work_date, count(*) AS audit_rows
                 FROM audit_history GROUP BY ALL)
SELECT work_date, count(staff_no) FILTER (clock_rows > 0 AND audit_rows > 0) AS matched_staff,
       count(staff_no) FILTER (audit_rows IS NULL) AS clock_only_staff,
       count(staff_no) FILTER (clock_rows IS NULL) AS audit_only_staff,
       coalesce(max(clock_rows) FILTER (staff_no IS NULL), 0) AS unnumbered_clock_rows,
       coalesce(max(audit_rows) FILTER (staff_no IS NULL), 0) AS unnumbered_audit_rows
FROM clocked FULL JOIN audited USING (staff_no, work_date)
WHERE work_date IS NOT NULL
GROUP BY ALL
"""

AUDITS_MISSING_FROM_REPORT = f"""
WITH days AS (SELECT DISTINCT staff_no, work_date FROM clock_history WHERE {_HAS_STAFF_DAY}),
     missing AS (SELECT * FROM audit_history ANTI JOIN days ON staff_no = cascade_id AND work_date = item_date)
SELECT seq, cascade_id, item_date,
       CASE WHEN NOT ({_HAS_AUDITED_DAY}) THEN 'no_key' WHEN work_date IS NULL THEN 'unknown_staff'
            ELSE 'no_clocking_that_day' END AS reason,
       work_date AS nearest_work_date
FROM missing LEFT JOIN days ON staff_no = if(item_date IS NULL, NULL, cascade_id)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY abs(work_date - item_date), work_date) = 1
"""

LOOKUP_GAPS = """
WITH staff AS (
    SELECT staff_no, staff_no::VARCHAR AS id, count(DISTINCT work_date) AS days_affected
    FROM clock_history WHERE staff_no IS NOT NULL GROUP BY staff_no
), matched AS (
    SELECT staff.*, count(employee_id) AS path_count, coalesce(max(lm_path), '') AS some_path
    FROM staff LEFT JOIN (SELECT DISTINCT * FROM manager_paths) ON employee_id = id GROUP BY ALL
)
SELECT staff_no,
       CASE WHEN path_count > 1 THEN 'several_paths' WHEN path_count = 1 THEN 'blank_path'
            WHEN id IN (SELECT ltrim(trim(employee_id, ' '), '0') FROM manager_paths) THEN 'misspelt_id'
            ELSE 'absent' END AS problem,
       path_count, days_affected
FROM matched
WHERE path_count <> 1 OR some_path = ''
"""

STAFF_NAME_CONFLICTS = f"""
SELECT staff_no, count(*) AS spellings, count(DISTINCT {normalize_name("name")}) AS distinct_names,
       first(name ORDER BY uses DESC, name) AS preferred_name, max(uses) AS preferred_rows
FROM (SELECT staff_no, name, count(*) AS uses FROM ({_RECORDED_NAMES}) WHERE trim(name, ' ') <> '' GROUP BY ALL)
GROUP BY staff_no
HAVING spellings >= 2
"""

SUGGEST_MISSING_STAFF_IDS = f"""
WITH named AS (
    SELECT seq, staff_no, organisation_group, string_split({normalize_name("staff_name")}, '') AS letters
    FROM clock_history WHERE trim(staff_name, ' ') <> ''
), alphabet AS (
    SELECT list_sort(list_distinct(flatten(list(DISTINCT letters)))) AS known FROM named
), spelt AS (
    -- DuckDB measures edits in bytes, so each letter is given a one-byte stand-in.
    SELECT seq, staff_no, organisation_group,
           array_to_string(list_transform(letters, lambda l: chr(list_position(known, l))), '') AS name
    FROM (SELECT *, (SELECT known FROM alphabet) AS known FROM named)
), candidates AS (
    SELECT organisation_group, asked.name, staff_no, levenshtein(asked.name, known.name) AS distance
    FROM (SELECT DISTINCT organisation_group, name FROM spelt WHERE staff_no IS NULL) asked
    JOIN (SELECT DISTINCT * EXCLUDE (seq) FROM spelt WHERE staff_no IS NOT NULL) known USING (organisation_group)
    WHERE distance <= 2
)
SELECT seq, first(c.staff_no ORDER BY distance, c.staff_no) AS suggested_staff_no, min(distance) AS name_distance,
       count(DISTINCT c.staff_no) AS candidate_count
FROM spelt LEFT JOIN candidates c USING (organisation_group, name)
WHERE spelt.staff_no IS NULL
GROUP BY seq
"""

STAFF_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT staff_no, nullif({normalize_name("name")}, '') AS name FROM ({_RECORDED_NAMES})
), reach AS (
    SELECT staff_no, staff_no AS other FROM held
    UNION
    SELECT reach.staff_no, b.staff_no FROM reach JOIN held a ON a.staff_no = other JOIN held b ON a.name = b.name
)
SELECT staff_no, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY staff_no
"""

STAFF_GROUP_SPELLS = f"""
WITH days AS (
    SELECT * FROM clock_history
    WHERE {_HAS_STAFF_DAY} AND organisation_group IS NOT NULL AND payroll_group IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY staff_no, work_date)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY staff_no ORDER BY work_date)
            - row_number() OVER (PARTITION BY staff_no, organisation_group, payroll_group ORDER BY work_date) AS run
    FROM days
)
SELECT staff_no, min(work_date) AS valid_from,
       lead(min(work_date)) OVER (PARTITION BY staff_no ORDER BY min(work_date)) AS valid_to,
       organisation_group, payroll_group, count(*) AS days_seen
FROM runs
GROUP BY staff_no, organisation_group, payroll_group, run
"""

AUDITS_WITH_GROUP_AS_OF = f"""
WITH days AS (
    SELECT staff_no, work_date, arg_max(organisation_group, seq) AS held
    FROM clock_history WHERE {_HAS_STAFF_DAY} AND organisation_group IS NOT NULL GROUP BY ALL
)
SELECT seq, cascade_id, worked.held AS group_on_work_day, acted.held AS group_on_action_day,
       coalesce(worked.held <> acted.held, false) AS moved
FROM audit_history
ASOF LEFT JOIN days worked ON worked.staff_no = cascade_id AND item_date >= worked.work_date
ASOF LEFT JOIN days acted ON acted.staff_no = cascade_id AND action_time >= acted.work_date
"""

EDIT_RATE_BY_MANAGER = f"""
WITH days AS (SELECT DISTINCT staff_no, work_date, {_DAY_WAS_CHANGED} AS changed FROM clock_history),
     above AS (SELECT DISTINCT employee_id, unnest(string_split(lm_path, '/')) AS manager_id FROM manager_paths)
SELECT manager_id, count(DISTINCT staff_no) AS staff_count, count(*) AS clocked_days,
       count(*) FILTER (changed) AS changed_days, avg(changed::INT) AS change_rate
FROM days JOIN above ON employee_id = staff_no::VARCHAR
WHERE manager_id <> '' AND work_date IS NOT NULL
GROUP BY manager_id
"""

CHANGES_OUTSIDE_LINE = f"""
WITH above AS (
    SELECT * FROM (SELECT employee_id, unnest(string_split(lm_path, '/')) AS manager_id FROM manager_paths)
    WHERE manager_id <> ''
), entitled AS (
    SELECT employee_id, {normalize_name("name")} AS name
    FROM above JOIN (SELECT DISTINCT * FROM ({_RECORDED_NAMES})) ON manager_id = staff_no::VARCHAR
)
SELECT actor, cascade_id, count(*) AS changes, min(item_date) AS first_day, max(item_date) AS last_day
FROM ({_DISTINCT_AUDITS})
ANTI JOIN entitled ON employee_id = cascade_id::VARCHAR AND name = {normalize_name("actor")}
WHERE {IS_CHANGE} AND actor NOT IN ('', 'null') AND cascade_id::VARCHAR IN (SELECT employee_id FROM above)
GROUP BY ALL
"""

STALE_MANAGER_PATHS = """
WITH RECURSIVE filed AS (
    SELECT employee_id, min(lm_path) AS stored_path, string_split(min(lm_path), '/')[-1] AS manager
    FROM manager_paths WHERE employee_id IS NOT NULL AND lm_path <> '' GROUP BY employee_id
), walks AS (
    SELECT employee_id, [manager] AS met FROM filed
    UNION ALL
    SELECT walks.employee_id, [manager] || met FROM walks JOIN filed ON filed.employee_id = met[1]
    WHERE NOT list_contains(met, manager)
), ended AS (
    SELECT employee_id, array_to_string(met, '/') AS rebuilt_path
    FROM walks WHERE met[1] NOT IN (SELECT employee_id FROM filed)
)
SELECT employee_id, if(rebuilt_path IS NULL, 'loop', 'differs') AS status, stored_path, rebuilt_path
FROM filed LEFT JOIN ended USING (employee_id)
WHERE rebuilt_path IS DISTINCT FROM stored_path
"""

MANAGER_SPANS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT employee_id, string_split(lm_path, '/')[-1] AS manager_id
    FROM manager_paths WHERE manager_id NOT IN ('', employee_id)
), routes AS (
    SELECT employee_id, manager_id, [employee_id, manager_id] AS met FROM links
    UNION ALL
    SELECT routes.employee_id, links.manager_id, met || [links.manager_id]
    FROM routes JOIN links ON links.employee_id = routes.manager_id
    WHERE NOT list_contains(met, links.manager_id)
)
SELECT manager_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS all_reports, max(steps) AS levels
FROM (SELECT employee_id, manager_id, min(len(met)) - 1 AS steps FROM routes GROUP BY ALL)
GROUP BY manager_id
"""
