"""End-to-end tests of the daily job against hand-computed results. The names and the corrupted cell are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shiftledger.functions.dates import FISCAL_YEAR_SETTING
from shiftledger.operators.sql import (
    AUDITS_AFTER_LOAD,
    CLOCKINGS_AFTER_LOAD,
    merged_audits,
    merged_clockings,
)
from shiftledger.plans import sql
from shiftledger.plans.drill import daily_run_restart
from shiftledger.plans.workbooks import read_audit_workbooks, read_clock_workbooks
from shiftledger.schemas import (
    AUDIT_GROUPS_SCHEMA,
    AUDIT_HISTORY_SCHEMA,
    CLOCK_DAYS_SCHEMA,
    CLOCK_HISTORY_SCHEMA,
    REPORT_SCHEMA,
)
from shiftledger.sources.extracts import read_extracts
from shiftledger.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.builders import (
    AUDIT_HEADERS,
    CLOCK_HEADERS,
    MONDAY,
    make_workbook,
    write_files,
    write_tables,
)
from tests.support import assert_matches_sql, list_data_files, collect_sorted_rows

FRIDAY = date(2024, 4, 5)
TUESDAY = date(2024, 4, 9)

AUDIT_SHEET = [
    [
        "Mon 08/04/24",
        "09 Apr 2024, 10:15:00",
        "M1",
        "Ash Lee [007]",
        "Edit",
        "0800",
        "0815",
    ],
    [
        "Mon 08/04/24",
        "09 Apr 2024, 16:00:00",
        "M1",
        "Ash Lee [007]",
        "Edit",
        "0800",
        "0815",
    ],
    [
        "Mon 08/04/24",
        "11 Apr 2024, 09:00:00",
        "M1",
        "Ash Lee [007]",
        "Edit",
        "0800",
        "0815",
    ],
    [
        "Mon 08/04/24",
        "12 Apr 2024, 09:00:00",
        "M1",
        "Ash Lee [007]",
        "Add",
        None,
        "1700",
    ],
    ["Mon 08/04/24", "unknown", None, "Ash Lee [007]", "Approve", None, None],
    [
        "Fri 05/04/24",
        "06 Apr 2024, 08:00:00",
        "M2",
        "Bo Kim [12]",
        "Edit",
        "0900",
        "0930",
    ],
    [
        "Thu 04/04/24",
        "06 Apr 2024, 08:00:00",
        "M2",
        "Bo Kim [12]",
        "Edit",
        "0900",
        "0930",
    ],
    [None, "06 Apr 2024, 08:00:00", "M2", "Bo Kim [12]", "Edit", "0900", "0930"],
    ["Mon 08/04/24", "09 Apr 2024, 10:00:00", "M1", "System", "Recalc", None, None],
    [
        "Tue 09/04/24",
        "10 Apr 2024, 08:00:00",
        "M2",
        "Bo Kim [12]",
        "Delete",
        "0900",
        None,
    ],
]
CLOCK_SHEET = [
    [None, "7", "Old", "P0", "Mon 08/04/24", "08:15Â\xa012:00", "late"],
    ["Ash Lee", "7", "Ops", "P1", "Mon 08/04/24", "08:15 12:00", "late"],
    ["Ash Lee", "7", "Ops", "P2", "Mon 08/04/24", "08:15 12:00 17:00", None],
    ["Ash Lee", "7", "Ops", "P2", "Mon 08/04/24", "08:15 12:00 17:00", "N/A"],
    ["Bo Kim", "12", "Field", "P1", "Fri 05/04/24", None, None],
    ["Cy Fox", "temp", "Field", "P1", "Mon 08/04/24", "09:00", None],
    ["Di Roy", "agency", "Ops", "P2", "Mon 08/04/24", "10:00", None],
    ["Bo Kim", "12", "Field", "P1", "Thu 04/04/24", "09:00", None],
    [None, "30", "A", "P1", "Tue 09/04/24", "07:00", None],
    [None, "30", "B", "P2", "Tue 09/04/24", "07:30", None],
]
FILES = {
    "__audit__1.xlsx": make_workbook(AUDIT_HEADERS, *AUDIT_SHEET),
    "__clock__1.xlsx": make_workbook(CLOCK_HEADERS, *CLOCK_SHEET),
}
MANAGER_PATHS = [
    {"employee_id": "7", "lm_path": "Root/M1"},
    {"employee_id": "012", "lm_path": "Root/M2"},
]
EXPECTED_REPORT_ROWS = [
    (7, MONDAY, "M1", "Root/M1"),
    (7, MONDAY, "null", "Root/M1"),
    (12, FRIDAY, "M2", None),
]
EXPECTED_ROW_COUNTS = {
    "audits": 7,
    "clockings": 8,
    "audits_cleaned": 4,
    "clockings_cleaned": 4,
    "joined": 3,
}


@pytest.fixture
def landing(tmp_path):
    return write_files(tmp_path / "landing", FILES)


@pytest.fixture
def lookup(tmp_path):
    return f"{write_tables(tmp_path / 'tables', manager_paths=MANAGER_PATHS)}/manager_paths.parquet"


def collect_report_rows(report_df):
    return collect_sorted_rows(report_df, "staff_no", "work_date", "actor", "lm_path")


def test_cli_store_lifecycle(spark, landing, lookup, tmp_path, command):
    store_args = ("--store", tmp_path / "store")
    extracts_dir = tmp_path / "extracts"
    run_args = ("run", *store_args, "--landing", landing, "--lookup", lookup)
    assert command(*run_args)["table_rows"] == EXPECTED_ROW_COUNTS
    assert [load["rows_appended"] for load in command(*run_args)["loads"]] == [0, 0]
    assert command("dedup", *store_args)["audits"]["rows_removed"] == 0
    assert command("verify", *store_args, "--lookup", lookup) == {"outdated_days": {}}

    for _ in range(2):
        command("publish", *store_args, "--output", extracts_dir)
    partitions = {
        "financial_year=2023-2024/week_number=54",
        "financial_year=2024-2025/week_number=2",
    }
    assert {
        str(path.parent.relative_to(extracts_dir))
        for path in extracts_dir.rglob("*.json")
    } == partitions
    assert collect_report_rows(read_extracts(spark, str(extracts_dir))) == [
        (staff_no, str(day), *rest) for staff_no, day, *rest in EXPECTED_REPORT_ROWS
    ]

    assert command("archive", *store_args, "--cutoff", "2024-04-06") == {
        "audits": 1,
        "clockings": 1,
    }
    assert set(
        command("verify", *store_args, "--lookup", lookup)["outdated_days"].values()
    ) == {1}
    command(*run_args, "--incremental")
    assert (
        collect_report_rows(Store(spark, str(store_args[1])).report.read())
        == EXPECTED_REPORT_ROWS[:2]
    )

    query_args = (
        "query",
        "analytics.managers.manager_spans",
        "--data",
        tmp_path / "tables",
        "--output",
        tmp_path / "spans",
    )
    assert command(*query_args) == {"rows": 2} and list_data_files(tmp_path / "spans")


def test_run_with_custom_keywords_fiscal_year_and_catalog_tables(
    spark, lookup, tmp_path, command
):
    landing = write_files(
        tmp_path / "landing", dict(zip(("trail.xlsx", "punches.xlsx"), FILES.values()))
    )
    spark.read.parquet(lookup).createOrReplaceTempView("line_managers")
    options = (
        "--audit-keyword=trail",
        "--clock-keyword=punches",
        "--fiscal-year-start=01-01",
        "--database=default",
    )
    try:
        command(
            "run",
            "--store",
            tmp_path / "store",
            "--landing",
            landing,
            "--lookup",
            "line_managers",
            *options,
        )
    finally:
        spark.conf.unset(FISCAL_YEAR_SETTING)
    assert {
        name: spark.table(name).count() for name in EXPECTED_ROW_COUNTS
    } == EXPECTED_ROW_COUNTS
    assert (
        collect_report_rows(spark.table("joined")) == EXPECTED_REPORT_ROWS
        and spark.table("joined").schema == REPORT_SCHEMA
    )
    weeks = set(
        collect_sorted_rows(spark.table("joined"), "financial_year", "week_number")
    )
    assert weeks == {("2024-2025", 15), ("2024-2025", 16)}


def test_parquet_exports_load_same_row_counts_as_workbooks(lookup, tmp_path, command):
    for name, headers, sheet in (
        ("audits", AUDIT_HEADERS, AUDIT_SHEET),
        ("clockings", CLOCK_HEADERS, CLOCK_SHEET),
    ):
        columns = [
            [None if cell == "N/A" else cell for cell in column]
            for column in zip(*sheet)
        ]
        pq.write_table(pa.table(columns, names=headers), tmp_path / name)
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("audits", "clockings", "store")
    ]
    assert (
        command("load", *path_args, "--lookup", lookup)["table_rows"]
        == EXPECTED_ROW_COUNTS
    )


@pytest.fixture(scope="module")
def workbook_rows(spark, awkward_tables, tmp_path_factory):
    """Write the edge-case tables, using parsed workbook rows as both export tables so reference SQL can query them."""
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("read"), seed=1)
    for kind, read_workbooks in (
        ("audit", read_audit_workbooks),
        ("clock", read_clock_workbooks),
    ):
        export_df = read_workbooks(spark, awkward_tables).withColumn(
            "export_id", F.col("file_id")
        )
        pq.write_table(export_df.toArrow(), f"{data_dir}/{kind}_export.parquet")
    return data_dir


def test_run_interrupted_twice_matches_uninterrupted_run(
    spark, awkward_tables, workbook_rows
):
    audit_keys = ("cascade_id", "item_date")
    clock_keys = ("staff_no", "work_date")
    tables = {
        "audits": (sql.INGEST_AUDITS, *audit_keys),
        "clockings": (sql.INGEST_CLOCKINGS, *clock_keys),
        "audits_cleaned": (merged_audits(AUDITS_AFTER_LOAD), *audit_keys),
        "clockings_cleaned": (merged_clockings(CLOCKINGS_AFTER_LOAD), *clock_keys),
        "joined": (sql.REPORT_AFTER_LOAD, *clock_keys),
    }
    summary_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {staff_col}) AS staff_count, "
        f"min({date_col}) AS first_day, max({date_col}) AS last_day FROM ({table_sql})"
        for name, (table_sql, staff_col, date_col) in tables.items()
    )
    assert_matches_sql(
        daily_run_restart(spark, awkward_tables), summary_sql, workbook_rows
    )
