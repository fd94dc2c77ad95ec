"""Analytics tests with hand-computed expected results, covering rules that random data rarely exercises."""

import re
from datetime import date, timedelta

import pytest

from shiftledger.analytics import coverage, hours
from shiftledger.plans.load import unseen_clockings
from tests.builders import MONDAY, make_dataframe, write_tables
from tests.support import get_formatted_plan, collect_sorted_rows


def day(offset, **overrides):
    return {"work_date": MONDAY + timedelta(offset)} | overrides


def clockings(spark, *rows):
    return make_dataframe(spark, "clock_history", *rows).drop("row_num")


def test_pay_corrections_count_only_changed_minutes_on_existing_days(spark):
    history_df = clockings(
        spark, day(0, clockings="0800"), day(0), day(1), day(2), day(3)
    )
    duplicate = day(0, clockings="0800")
    new_day = day(4)
    extended = day(1, clockings="0800 1730")
    rescheduled = day(2, clockings="0900 1800")
    voided = day(3, clockings="----")
    corrections_df = hours.compute_pay_corrections(
        history_df, clockings(spark, duplicate, extended, rescheduled, voided, new_day)
    )
    assert collect_sorted_rows(corrections_df) == [
        (7, "2024-2025", 2, 2, 1080, 570, -510)
    ]


def test_friday_night_shift_earns_night_and_weekend_premiums(spark):
    premiums_df = hours.compute_premium_minutes(
        clockings(spark, day(4, clockings="2200 0200 0230 0700"))
    )
    assert collect_sorted_rows(
        premiums_df, "worked_minutes", "night_minutes", "weekend_minutes"
    ) == [(510, 390, 390)]


def test_reports_missed_breaks_only_for_staff_who_clock_breaks(spark):
    days_with_break = [
        day(offset, clockings="0800 1200 1220 1700") for offset in range(2)
    ]
    history_df = clockings(
        spark,
        *days_with_break,
        day(2, clockings="0800 1200 1219 1700"),
        day(2, staff_no=12)
    )
    assert collect_sorted_rows(
        hours.find_days_without_break(history_df), "staff_no", "longest_break"
    ) == [(7, 19)]


def test_absence_spell_spans_days_without_records(spark):
    absences = [day(offset, clockings=None) for offset in (0, 4, 7)]
    scores_df = hours.compute_bradford_factors(
        clockings(spark, *absences, day(1), day(1, clockings=""))
    )
    assert collect_sorted_rows(scores_df, "spells", "absent_days", "score") == [
        (2, 3, 12)
    ]


def test_rolling_average_uses_17_week_window_including_weeks_off(spark):
    averages_df = hours.compute_rolling_averages(
        clockings(spark, day(0), day(7 * 16), day(7 * 17))
    )
    assert collect_sorted_rows(averages_df, "period_weeks", "period_minutes") == [
        (1, 540),
        (17, 1080),
        (17, 1080),
    ]


def test_low_headcount_includes_missing_days_only_up_to_last_recorded_date(spark):
    weekday_offsets = [7 * week + weekday for week in range(4) for weekday in range(4)]
    baseline_rows = [
        day(offset, staff_no=staff_no)
        for offset in weekday_offsets
        for staff_no in range(4)
    ]
    history_df = clockings(
        spark, *baseline_rows, day(29), day(29), day(30), day(30, staff_no=1)
    )
    assert collect_sorted_rows(coverage.find_low_headcount_days(history_df)) == [
        ("Ops", MONDAY + timedelta(28 + headcount), headcount, 4)
        for headcount in (0, 1)
    ]


def test_mistyped_year_does_not_trigger_low_headcount_alert(spark):
    baseline_rows = [
        day(7 * week, staff_no=staff_no) for week in range(5) for staff_no in range(4)
    ]
    history_df = clockings(spark, *baseline_rows, {"work_date": date(2068, 1, 1)})
    assert collect_sorted_rows(coverage.find_low_headcount_days(history_df)) == []
    assert collect_sorted_rows(
        coverage.find_low_headcount_days(history_df, as_of=date(2025, 1, 1))
    ) == [("Ops", MONDAY + timedelta(35), 0, 4)]


@pytest.mark.parametrize("query", [unseen_clockings, hours.payroll_adjustments])
def test_preview_pushes_down_batch_date_filter(spark, tmp_path, query):
    plan = get_formatted_plan(
        query(
            spark,
            write_tables(tmp_path, clock_history=[day(0), day(1)], clock_export=[{}]),
        )
    )
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*work_date:date", plan
    )
    assert len(pushed_filters) == plan.count("work_date:date") > 0
    assert all("EqualTo(work_date,2024-04-08)" in filters for filters in pushed_filters)
