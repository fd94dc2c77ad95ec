"""Tests for load lineage: point-in-time reports and export withdrawal."""

import pyarrow.parquet as pq
import pytest

from shiftledger.feeds import CLOCKINGS, FEEDS
from shiftledger.plans.deliveries import load_with_lineage, build_report_as_of, withdraw
from shiftledger.sources.dataset import Dataset
from tests.builders import MONDAY, make_dataframe, write_tables
from tests.support import (
    Stopped,
    list_data_files,
    collect_sorted_rows,
    inject_failure_before_commit,
)

TABLES = {
    "clock_history": [{}, {"staff_no": 8}],
    "audit_history": [{}, {"cascade_id": 8}],
    "clock_export": [
        {"export_id": 3, "clockings": "11:00"},
        {"export_id": 3, "clockings": "09:00"},
        {"export_id": 2, "clockings": "09:00"},
        {"export_id": 2, "clockings": "10:00"},
        {"export_id": 2},
        {"export_id": 2, "work_date": "31/02/25"},
    ],
    "audit_export": [{"export_id": 2, "actor": "M2", "subject": "Bo Kim [8]"}],
}


@pytest.fixture
def data(spark, tmp_path):
    return Dataset(spark, write_tables(tmp_path / "tables", **TABLES))


def collect_ordered_punches(store):
    versions_df = store.history(CLOCKINGS).read().filter("staff_no = 7")
    return [
        punches for _, punches in collect_sorted_rows(versions_df, "seq", "clockings")
    ]


def test_interrupted_load_resumes_and_report_as_of_is_read_only(data):
    store = data.new_store(*FEEDS)
    with pytest.raises(Stopped):
        load_with_lineage(
            inject_failure_before_commit(store, "clockings"),
            CLOCKINGS,
            data.export(CLOCKINGS),
        )
    assert [
        load_with_lineage(store, CLOCKINGS, data.export(CLOCKINGS)) for _ in range(2)
    ] == [3, 0]
    assert collect_ordered_punches(store) == ["0800 1700", "0900", "1000", "1100"]
    assert (
        store.deliveries(CLOCKINGS).count(),
        store.quarantine(CLOCKINGS).count(),
    ) == (5, 1)

    files_before = list_data_files(store.location)
    snapshot_df = build_report_as_of(store, data.manager_paths, 2)
    assert collect_sorted_rows(
        snapshot_df, "staff_no", "clockings", "still_current"
    ) == [
        (7, "0800 1700\n0900\n1000", False),
        (8, "0800 1700", True),
    ]
    assert files_before and list_data_files(store.location) == files_before


def test_withdrawal_recovers_from_failures_and_resequences_redelivered_rows(
    spark, data
):
    store = data.new_store(*FEEDS)
    bad_exports_df = spark.sql("select 'clock' as kind, 2L as export_id")
    for feed in FEEDS:
        load_with_lineage(store, feed, data.export(feed))
    for table in ("clockings", "clockings_deliveries"):
        with pytest.raises(Stopped):
            withdraw(
                inject_failure_before_commit(store, table),
                bad_exports_df,
                data.manager_paths,
            )

    expected = [
        ("clock", 3, 2, 7, MONDAY, "kept", 2, 3),
        ("clock", 4, 2, 7, MONDAY, "removed", None, None),
    ]
    assert (
        collect_sorted_rows(withdraw(store, bad_exports_df, data.manager_paths))
        == expected
    )
    assert collect_ordered_punches(store) == ["0800 1700", "1100", "0900"]
    assert collect_sorted_rows(
        store.report.read(), "staff_no", "actor", "clockings"
    ) == [
        (7, "M1", "0800 1700\n1100\n0900"),
        (8, "M1", "0800 1700"),
        (8, "M2", "0800 1700"),
    ]
    files_before = list_data_files(store.location)
    assert (
        collect_sorted_rows(withdraw(store, bad_exports_df, data.manager_paths))
        == expected
        and list_data_files(store.location) == files_before
    )
    assert (
        load_with_lineage(
            store,
            CLOCKINGS,
            make_dataframe(
                spark, "clock_export", {"export_id": 2, "clockings": "10:05"}
            ),
        )
        == 1
    )


def test_cli_deliver_recall_and_withdraw(data, tmp_path, command):
    path_args = "--store", tmp_path / "store", "--lookup", data.path("manager_paths")
    export_args = (
        "--audits",
        data.path("audit_export"),
        "--clockings",
        data.path("clock_export"),
    )
    assert command("deliver", *path_args, *export_args) == {"audits": 1, "clockings": 4}
    assert command("recall", 1, *path_args, "--output", tmp_path / "past") == {
        "rows": 0
    }
    assert pq.read_table(tmp_path / "past").column_names[-1] == "still_current"
    assert command("withdraw", "clock", 2, *path_args) == {"kept": 1, "removed": 2}
