"""Tests for maintenance of a live store: catalog publishing and erasure of former employees' data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from shiftledger.feeds import FEEDS
from shiftledger.plans import retention
from shiftledger.plans.catalog import publish_to_catalog
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.staging import TrialFolder
from tests.builders import make_dataframe, write_tables
from tests.support import (
    Stopped,
    to_local_path,
    collect_sorted_rows,
    inject_failure_before_commit,
)

LAST_OF_SEPTEMBER = date(2024, 9, 30)
FIRST_OF_OCTOBER = date(2024, 10, 1)

# Staff 7 and 8 have left (8's only dated row is an audit). 9 was active on the retention date, and 10 has no dated row.
STAFF_TABLES = {
    "clock_history": [
        {},
        {"staff_no": 8, "work_date": None},
        {"staff_no": 9},
        {"staff_no": 10, "work_date": None},
    ]
    + [{"staff_no": None}],
    "audit_history": [{}, {"cascade_id": 8}, {"cascade_id": 9, "actor": "Ash Lee"}]
    + [{"cascade_id": 9, "item_date": retention.RETENTION_DATE}],
}


def test_catalog_table_returns_old_rows_until_republish_succeeds(
    spark, tmp_path, command
):
    store = Dataset(
        spark, write_tables(tmp_path, clock_history=[{}], audit_history=[{}])
    ).new_store(*FEEDS)
    make_dataframe(spark, "manager_paths", {}).createOrReplaceTempView(
        "reporting_lines"
    )
    table_names = publish_to_catalog(store, "dashboards", "reporting_lines")

    make_dataframe(spark, "manager_paths", {"lm_path": "1/3"}).createOrReplaceTempView(
        "reporting_lines"
    )
    with pytest.raises(Stopped):
        publish_to_catalog(
            inject_failure_before_commit(store, "joined"),
            "dashboards",
            "reporting_lines",
        )
    assert collect_sorted_rows(spark.table("dashboards.joined"), "lm_path") == [
        ("1/2",)
    ]
    assert command(
        "name", "dashboards", "--store", store.location, "--lookup", "reporting_lines"
    ) == {"tables": table_names}
    assert collect_sorted_rows(spark.table("dashboards.joined"), "lm_path") == [
        ("1/3",)
    ]
    assert [spark.table(f"dashboards.{name}").count() for name in table_names] == [
        1
    ] * 5


def test_temporary_store_retains_no_copies_of_erased_rows(spark, tmp_path, monkeypatch):
    temp_dir = TrialFolder(spark)
    monkeypatch.setattr(retention, "TrialFolder", lambda session: temp_dir)
    retention.erase_leavers(spark, write_tables(tmp_path, **STAFF_TABLES))
    files = to_local_path(temp_dir.path).rglob("*.parquet")
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert {row.get("staff_no", row.get("cascade_id")) for row in rows} == {None, 9, 10}
