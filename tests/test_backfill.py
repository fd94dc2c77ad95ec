"""Tests for misrouted or late-arriving workbooks. The corrupt file is intentional."""

from datetime import date, datetime

from shiftledger.plans.backfill import workbook_delivery_lag
from tests.builders import CLOCK_HEADERS, make_workbook, write_tables
from tests.support import collect_sorted_rows


def make_clocking_row(punches="08:00 17:00", staff_no="7", day="08/04/24", group="Ops"):
    return ["Ash Lee", staff_no, group, "P1", day, punches, None]


def make_clock_file(file_name, *rows, **extra_fields):
    return {
        "file_name": file_name,
        "file_bytes": make_workbook(CLOCK_HEADERS, *rows),
        **extra_fields,
    }


def test_delivery_lag_uses_only_first_upload_per_staff_day(spark, tmp_path):
    first_upload_rows = [
        make_clocking_row(day=day)
        for day in ("08/04/24", "01/05/25", "08/05/25", "09/05/25")
    ]
    files = [
        make_clock_file(
            "a__clock__",
            make_clocking_row(day="01/05/25", group="Field"),
            uploaded_at=datetime(2025, 5, 20),
        ),
        make_clock_file(
            "c__clock__",
            make_clocking_row(day="08/05/25", group="Field"),
            uploaded_at=datetime(2025, 5, 10, 9),
        ),
        make_clock_file(
            "b__clock__",
            *first_upload_rows,
            make_clocking_row(staff_no="temp"),
            uploaded_at=datetime(2025, 5, 10, 9)
        ),
        make_clock_file(
            "d__clock__",
            make_clocking_row(day="12/05/25"),
            uploaded_at=datetime(2025, 5, 10, 23, 59),
        ),
        make_clock_file(
            "e__clock__",
            make_clocking_row(day="13/05/25", group=None),
            uploaded_at=datetime(2025, 5, 10),
        ),
    ]
    input_dir = write_tables(tmp_path, clock_history=[{}], landing_files=files)
    assert collect_sorted_rows(workbook_delivery_lag(spark, input_dir)) == [
        (None, date(2025, 5, 10), 1, 1, -3, -3),
        ("Ops", date(2025, 5, 10), 4, 2, 1, 9),
    ]
