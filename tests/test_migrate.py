"""Tests for warehouse table migration and CLI commands on the migrated store. All staff data is synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftledger.analytics.sql import EDIT_RATE_BY_MANAGER, WEEKLY_PAYROLL_HOURS
from shiftledger.feeds import AUDITS, CLOCKINGS
from shiftledger.operators.sql import CLOCK_COLUMNS
from shiftledger.plans.migrate import rename_from_headers, import_history
from shiftledger.plans.sql import REPORT_AFTER_LOAD
from shiftledger.schemas import CLOCK_HISTORY_SCHEMA
from tests.builders import MONDAY
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def warehouse_clockings(tmp_path):
    """Write two Parquet files that store dates as timestamps and IDs as floats."""
    warehouse_dir = tmp_path / "warehouse"
    warehouse_dir.mkdir()
    base_row = dict.fromkeys(CLOCKINGS.headers, "x") | {
        "Date": datetime(2024, 4, 8),
        "Door": "2",
    }
    for name, ids in {
        "b": [3.0, 12345678.0, 7.5],
        "a": [12345678.0, float("nan"), 1.0],
    }.items():
        rows = [
            base_row | {"Staff_No": staff_no, "row_num": row_num}
            for row_num, staff_no in enumerate(ids)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows),
            warehouse_dir / f"{name}.parquet",
            row_group_size=2,
        )
    return str(warehouse_dir)


def test_import_casts_deduplicates_and_preserves_file_order(store, warehouse_clockings):
    assert [
        import_history(store, CLOCKINGS, warehouse_clockings) for _ in range(2)
    ] == [4, 0]
    history_df = store.history(CLOCKINGS).read()
    assert history_df.drop("Door").schema == CLOCK_HISTORY_SCHEMA
    assert [
        row[1:]
        for row in collect_sorted_rows(
            history_df, "seq", "staff_no", "work_date", "Door"
        )
    ] == [(staff_no, MONDAY, "2") for staff_no in (12345678, None, 1, 3)]


def test_import_rejects_table_from_wrong_feed(store, warehouse_clockings):
    with pytest.raises(ValueError, match="lacks: action_name"):
        import_history(store, AUDITS, warehouse_clockings)


def test_cli_import_analyse_stream_and_export(spark, awkward_tables, tmp_path, command):
    def get_table_path(name):
        return f"{awkward_tables}/{name}.parquet"

    def run_and_read(*args):
        command(*args, *store_args, "--output", tmp_path / "output")
        return spark.read.parquet(str(tmp_path / "output"))

    store_args = ("--store", tmp_path / "store")
    lookup_args = ("--lookup", get_table_path("manager_paths"))
    command(
        "import",
        *store_args,
        "--audits",
        get_table_path("audit_history"),
        "--clockings",
        get_table_path("clock_history"),
    )
    assert_matches_sql(
        run_and_read("analyse", "managers.change_rates", *lookup_args),
        EDIT_RATE_BY_MANAGER,
        awkward_tables,
    )
    open_years_sql = f"""
        WITH stored AS (SELECT min(seq) AS seq, {CLOCK_COLUMNS} FROM clock_history GROUP BY ALL),
             clock_history AS (FROM stored)
        SELECT * FROM ({WEEKLY_PAYROLL_HOURS}) WHERE financial_year >= '2025-2026'
    """
    weekly_hours_df = run_and_read(
        "analyse", "hours.payroll_weeks", "--since", "2025-04-06", *lookup_args
    )
    assert_matches_sql(weekly_hours_df, open_years_sql, awkward_tables)

    for kind in ("audit", "clock"):
        spark.read.parquet(get_table_path(f"{kind}_export")).write.parquet(
            str(tmp_path / kind)
        )
    source_args = ("--audits", tmp_path / "audit", "--clockings", tmp_path / "clock")
    command("stream", *store_args, *lookup_args, *source_args)
    report_df = run_and_read("export")
    assert " ".join(report_df.columns) == (
        "Name Staff_No Organisation_Group Payroll_Group Date Clockings Comments "
        "ActionTime Actor Action From To FinancialYear WeekNumber LM_Path"
    )
    assert_matches_sql(
        rename_from_headers(report_df), REPORT_AFTER_LOAD, awkward_tables
    )
