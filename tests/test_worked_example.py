"""Check each analytics query against hand-calculated results for a small synthetic dataset.

Ash (7) works on Monday and overnight on Tuesday, then transfers to the Yard group and misses a clock-out on Wednesday.
Bo (8) works on Monday and has a duplicate staff record (9). Ash and Bo edit each other's punches.
"""

from datetime import date, datetime, time, timedelta

import pytest

from shiftledger.analytics import (
    coverage,
    edits,
    hours,
    managers,
    punches,
    staff,
    trails,
)
from tests.builders import MONDAY, write_tables
from tests.support import collect_sorted_rows

MON, TUE, WED, THU, FRI = (MONDAY + timedelta(days) for days in range(5))
NEXT_YEAR = date(2025, 4, 8)
WEEK = ("2024-2025", 2)
ASH, BO = "Ash Lee", "Bo Kim"

CLOCKINGS = [
    {"clockings": "0800 1200 1700"},
    {"clockings": "0815 1000 1030 1100"},
    {"work_date": TUE, "clockings": "2330 0030"},
    {"work_date": WED, "clockings": "0600 ----", "organisation_group": "Yard"},
    {"staff_no": 8, "staff_name": BO, "clockings": "0830 0900"},
    {"staff_no": 9, "staff_name": "BO  KIM", "work_date": TUE, "clockings": None},
    {"staff_no": None, "staff_name": "Ash Lea", "work_date": TUE},
]
AUDITS = [
    {"actor": BO},
    {"actor": "M1", "action_name": "Approve", "from_value": None, "to_value": None},
    {
        "actor": "M1",
        "action_time": THU,
        "from_value": "0815",
        "to_value": "0800",
        "subject_name": "ash lee",
    },
    {
        "actor": ASH,
        "action_time": NEXT_YEAR,
        "action_name": "Add",
        "cascade_id": 8,
        "subject_name": BO,
    },
    {"actor": "M1", "item_date": FRI, "action_time": FRI, "action_name": "Absence"},
]
MANAGER_PATHS = [
    {"lm_path": "1/2"},
    {"employee_id": "2", "lm_path": "3"},
    {"employee_id": " 08", "lm_path": "3/2"},
]


def at(day, hour, minute=0):
    return datetime.combine(day, time(hour, minute))


EXPECTED_RESULTS = {
    coverage.reconcile_staff_days: [
        (MON, 2, 0, 0, 0, 0),
        (TUE, 0, 2, 0, 1, 0),
        (WED, 0, 1, 0, 0, 0),
        (FRI, 0, 0, 1, 0, 0),
    ],
    coverage.audits_missing_from_report: [(5, 7, FRI, "no_clocking_that_day", WED)],
    coverage.lookup_gaps: [(8, "misspelt_id", 0, 1), (9, "absent", 0, 1)],
    edits.actor_weekly_activity: [
        (ASH, *WEEK, 1, 0, 0, 0, 0, 1, 0),
        (BO, *WEEK, 0, 1, 0, 0, 0, 1, 0),
        ("M1", *WEEK, 0, 1, 0, 1, 1, 1, 0),
    ],
    edits.edit_delay_by_week: [
        (MON, "Add", 1, 365.0, 365, 365, 365, 1),
        (MON, "Edit", 2, 2.0, 1, 3, 3, 0),
    ],
    edits.changes_after_year_end: [(8, "2024-2025", 1, 1, 1, 3)],
    edits.unapproved_changes: [
        (7, MON, 3, "M1", THU, "changed_after_approval"),
        (8, MON, 4, ASH, NEXT_YEAR, "never_approved"),
    ],
    edits.contested_staff_days: [(7, MON, 2, f"M1\n{BO}", 2)],
    edits.punch_minutes_moved: [
        (BO, date(2024, 4, 1), 1, 0, 15, 15),
        ("M1", date(2024, 4, 1), 1, 15, 0, 15),
    ],
    edits.top_edited_staff: [("Ops", 1, 7, 1, 2), ("Ops", 2, 8, 1, 1)],
    hours.daily_worked_minutes: [
        (7, MON, 4, at(MON, 8, 15), at(MON, 11), 135, 30),
        (7, TUE, 2, at(TUE, 23, 30), at(WED, 0, 30), 60, 0),
        (7, WED, 1, at(WED, 6), at(WED, 6), 0, 0),
        (8, MON, 2, at(MON, 8, 30), at(MON, 9), 30, 0),
    ],
    hours.weekly_payroll_hours: [(7, *WEEK, 195, 0, 3, 1), (8, *WEEK, 30, 0, 1, 0)],
    hours.hourly_staffing: [
        ("Ops", at(MON, 8), 2, 75),
        ("Ops", at(MON, 9), 1, 60),
        ("Ops", at(MON, 10), 1, 30),
        ("Ops", at(TUE, 23), 1, 30),
        ("Ops", at(WED, 0), 1, 30),
    ],
    hours.short_rest_gaps: [(7, WED, TUE, 330)],
    hours.attendance_streaks: [(7, MON, WED, 3, None), (8, MON, MON, 1, None)],
    managers.edit_rate_by_manager: [
        (manager, 1, 3, 1, round(1 / 3, 9)) for manager in "12"
    ],
    managers.stale_manager_paths: [("7", "differs", "1/2", "3/2")],
    managers.manager_spans: [("2", 2, 2, 1), ("3", 1, 3, 2)],
    managers.changes_outside_line: [(BO, 7, 1, MON, MON), ("M1", 7, 1, MON, MON)],
    punches.punch_exceptions: [
        (7, WED, exception_type, 1, 4, "0600 ----")
        for exception_type in ("invalid_piece", "unpaired")
    ],
    punches.unaudited_punch_removals: [(7, MON, 3, 2, "1200")],
    staff.staff_name_conflicts: [(7, 2, 1, ASH, 7)],
    staff.suggest_missing_staff_ids: [(7, 7, 1, 1)],
    staff.staff_identity_clusters: [(7, 7, 1), (8, 8, 2), (9, 8, 2)],
    staff.staff_group_spells: [
        (7, MON, WED, "Ops", "P1", 2),
        (7, WED, None, "Yard", "P1", 1),
        (8, MON, None, "Ops", "P1", 1),
        (9, TUE, None, "Ops", "P1", 1),
    ],
    staff.audits_with_group_as_of: [
        (1, 7, "Ops", "Ops", False),
        (2, 7, "Ops", "Ops", False),
        (3, 7, "Ops", "Yard", True),
        (4, 8, "Ops", "Ops", False),
        (5, 7, "Yard", "Yard", False),
    ],
    trails.reverted_edits: [(3, 7, MON, 1, "0800", False)],
    trails.trace_edit_chains: [
        (1, 1, "0800", "0815", 1, False),
        (3, 1, "0800", "0800", 2, True),
    ],
    trails.mutual_edit_rings: [(ASH, ASH, 2, 1), (BO, ASH, 2, 1)],
}


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    folder = tmp_path_factory.mktemp("story")
    return write_tables(
        folder,
        clock_history=CLOCKINGS,
        audit_history=AUDITS,
        manager_paths=MANAGER_PATHS,
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_results(spark, story, query):
    assert collect_sorted_rows(query(spark, story)) == EXPECTED_RESULTS[query]
