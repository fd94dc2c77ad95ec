from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftledger.operators.consolidate import (
    get_latest_actions,
    merge_audit_groups,
    merge_by_available_keys,
    merge_clock_days,
)
from shiftledger.operators.report import build_report_from_histories
from tests.builders import make_dataframe
from tests.support import bag, collect_sorted_rows

LATER_DATE = date(2024, 4, 12)


def test_keeps_duplicate_comments_unless_entire_row_is_duplicated(spark):
    row = {"comment_text": "late"}
    history_df = make_dataframe(
        spark,
        "clock_history",
        row,
        row | {"row_num": None},
        row | {"payroll_group": "P2"},
    )
    assert collect_sorted_rows(
        merge_clock_days(history_df), "clockings", "comment_text"
    ) == [("0800 1700", "late\nlate")]


def test_staff_attributes_use_first_named_row_or_fall_back_to_last_row(spark):
    unnamed_rows = [
        {"staff_name": name, "organisation_group": group}
        for name, group in [("", "A"), (None, "B")]
    ]
    named_rows = [{"staff_name": " ", "organisation_group": None}, {}]
    for rows, expected in (
        (unnamed_rows, (None, "B")),
        (unnamed_rows + named_rows, (" ", None)),
    ):
        merged_df = merge_clock_days(make_dataframe(spark, "clock_history", *rows))
        assert collect_sorted_rows(merged_df, "staff_name", "organisation_group") == [
            expected
        ]


def test_concatenates_changes_per_column_newest_first(spark):
    history_df = make_dataframe(
        spark,
        "audit_history",
        {
            "action_time": None,
            "action_name": "Comment",
            "from_value": "",
            "to_value": "null",
        },
        {},
        {
            "action_time": LATER_DATE,
            "action_name": "Add",
            "from_value": None,
            "to_value": "1700",
        },
    )
    assert collect_sorted_rows(
        merge_audit_groups(history_df),
        "action_time",
        "action_name",
        "from_value",
        "to_value",
    ) == [(datetime(2024, 4, 12), "Add\nEdit\nComment", "0800\n", "1700\n0815")]


def test_groups_null_string_keys_but_drops_null_ids_and_dates(spark):
    rows = [
        {"actor": None},
        {"actor": "null"},
        {"cascade_id": None},
        {"item_date": None},
    ]
    history_df = make_dataframe(spark, "audit_history", *rows)
    assert collect_sorted_rows(
        merge_audit_groups(history_df), "actor", "cascade_id"
    ) == [("null", 7)]


def test_takes_extra_columns_from_latest_row_and_drops_source_id(spark):
    history_df = make_dataframe(
        spark, "audit_history", {}, {"action_time": LATER_DATE}, {}
    )
    merged_df = merge_audit_groups(
        history_df.withColumns({"Door.No": F.col("seq") * 10, "ID": F.col("seq")})
    )
    assert merged_df.columns[10:] == ["Door.No"]
    assert collect_sorted_rows(merged_df, "`Door.No`") == [(20,)]


def test_groups_by_remaining_columns_when_default_keys_are_missing(spark):
    history_df = make_dataframe(
        spark, "audit_history", {}, {"action_name": "Add"}, {"to_value": "0900"}
    )
    merged_df = merge_by_available_keys(
        history_df.select("seq", "action_name", "to_value")
    )
    assert collect_sorted_rows(merged_df) == [
        ("Edit", "0900", 3),
        ("Edit\nAdd", "0815", 1),
    ]


def test_rows_are_not_merged_without_grouping_keys(spark):
    history_df = make_dataframe(
        spark, "audit_history", {}, {"action_name": None}, {}
    ).select("seq", "action_name")
    assert collect_sorted_rows(
        merge_by_available_keys(get_latest_actions(history_df))
    ) == [("Edit", 1), ("null", 2)]


def test_report_is_unaffected_by_partitioning_or_later_duplicates(
    spark, awkward_tables
):
    table_names = ("audit_history", "clock_history", "manager_paths")
    *history_dfs, lookup_df = (
        spark.read.parquet(f"{awkward_tables}/{name}.parquet") for name in table_names
    )
    duplicated_dfs = [
        df.withColumn("seq", F.col("seq") + 10**6).union(df).repartition(7)
        for df in history_dfs
    ]
    report = bag(build_report_from_histories(*history_dfs, lookup_df))
    assert (
        bag(build_report_from_histories(*duplicated_dfs, lookup_df.union(lookup_df)))
        == report
    )
    assert set(report.values()) == {1}
