from datetime import date

import pyarrow as pa
import pytest

from shiftledger.feeds import AUDITS, CLOCKINGS
from shiftledger.operators.cleaning import (
    as_export_rows,
    clean_export,
    find_invalid_rows,
    normalize_headers,
)
from shiftledger.plans.exports import clean_audit_export, clean_clock_export
from shiftledger.plans.load import MalformedDateError
from tests.builders import CLOCK_HEADERS, MONDAY, make_dataframe
from tests.support import get_formatted_plan, collect_sorted_rows


def test_cutoff_date_is_inclusive_and_configurable(spark):
    raw_dates = [
        "04/04/24",
        "05/04/24",
        "08/04/24",
        "01/01/69",
        "Total",
        None,
        "31/02/25",
    ]
    raw_df = make_dataframe(
        spark, "clock_export", *({"work_date": raw_date} for raw_date in raw_dates)
    )
    assert collect_sorted_rows(clean_export(CLOCKINGS, raw_df), "seq") == [(2,), (3,)]
    assert collect_sorted_rows(
        clean_export(CLOCKINGS, raw_df, date(2024, 4, 6)), "seq"
    ) == [(3,)]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, small_tables):
    plan = get_formatted_plan(
        clean_export(AUDITS, spark.read.parquet(f"{small_tables}/audit_export.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_malformed_date_takes_precedence_over_other_validation_errors(spark):
    invalid_fields = {"action_time": "unknown", "subject": "System"}
    raw_df = make_dataframe(
        spark,
        "audit_export",
        {},
        invalid_fields,
        invalid_fields | {"item_date": "31/02/25"},
    )
    assert collect_sorted_rows(
        find_invalid_rows(AUDITS, raw_df), "seq", "reason", "dropped", "raw_value"
    ) == [
        (2, "no_action_time", False, "unknown"),
        (2, "no_staff_id", False, "System"),
        (3, "malformed_date", True, "31/02/25"),
    ]


@pytest.mark.parametrize("query", [clean_audit_export, clean_clock_export])
def test_strict_cleaning_fails_on_a_malformed_date(spark, awkward_tables, query):
    with pytest.raises(MalformedDateError):
        query(spark, awkward_tables, strict=True)


def test_sheet_from_external_reader_is_cleaned_like_a_workbook(spark):
    cells = [
        ["Ash Lee"],
        [7.0],
        ["Ops"],
        ["P1"],
        ["Mon 08/04/24"],
        ["08:00"],
        [float("nan")],
        ["Gate 2"],
        [1],
    ]
    sheet_df = spark.createDataFrame(
        pa.table(cells, names=[*CLOCK_HEADERS, "Door No.", "seq"])
    )
    cleaned_df = clean_export(CLOCKINGS, as_export_rows(CLOCKINGS, sheet_df))
    assert cleaned_df.columns[-1] == "Door_No."
    assert collect_sorted_rows(cleaned_df) == [
        (1, "Ash Lee", 7, "Ops", "P1", MONDAY, "0800", None, "Gate 2")
    ]
    with pytest.raises(ValueError, match="lacks: Staff_No"):
        as_export_rows(CLOCKINGS, sheet_df.drop("Staff No"))


def test_rejects_headers_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="ActionTime"):
        normalize_headers(
            spark.range(1).selectExpr("id as `Action Time`", "id as ActionTime"), ""
        )
