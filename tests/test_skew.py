"""Tests that the separate plan for skewed keys returns the same rows as the default plan."""

import re

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import skew
from shiftledger.operators.consolidate import (
    merge_audit_groups,
    merge_by_available_keys,
    merge_clock_days,
)
from shiftledger.operators.report import build_report_from_histories
from shiftledger.plans import sql
from shiftledger.sources.dataset import Dataset
from tests.builders import MONDAY, make_dataframe
from tests.support import (
    assert_matches_sql,
    bag,
    get_formatted_plan,
    collect_sorted_rows,
)


@pytest.fixture
def data(spark, awkward_tables):
    return Dataset(spark, awkward_tables)


@pytest.fixture(params=["some keys", "all keys"])
def crowd_keys(request, monkeypatch):
    """Return a function that patches skew detection to flag either half or all of the keys as skewed."""

    def is_skewed(df, keys):
        return F.xxhash64(*keys) > 0 if request.param == "some keys" else F.lit(True)

    return lambda: monkeypatch.setattr(skew, "crowded_keys", is_skewed)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which the null key and key 1 each account for a third of the rows."""
    return spark.range(450_000).selectExpr(
        "case id % 3 when 0 then null when 1 then 1 else id end as key"
    )


def test_detects_only_skewed_keys(skewed):
    assert collect_sorted_rows(
        skewed.filter(skew.crowded_keys(skewed, ["key"])).distinct()
    ) == [(None,), (1,)]
    assert skew.crowded_keys(skewed.filter("key > 1"), ["key"]) is None


def test_all_keys_are_flagged_when_skewed_key_limit_is_exceeded(skewed, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", 1)
    assert skewed.filter(~skew.crowded_keys(skewed, ["key"])).isEmpty()


def test_each_row_is_routed_to_exactly_one_branch(skewed):
    def make_key_counter(branch):
        return lambda df: df.groupBy("key").count().withColumn("way", F.lit(branch))

    key_counts_df = skew.merge_by_key(
        skewed, ["key"], make_key_counter("ordinary"), make_key_counter("crowded")
    )
    totals_df = key_counts_df.groupBy("way").agg(F.count("*"), F.sum("count"))
    assert collect_sorted_rows(totals_df) == [
        ("crowded", 2, 300_000),
        ("ordinary", 150_000, 150_000),
    ]


def test_skewed_staff_day_merges_match_reference_sql(data, crowd_keys):
    crowd_keys()
    assert_matches_sql(
        merge_clock_days(data.clockings), sql.CONSOLIDATE_CLOCKINGS, data.folder
    )
    assert_matches_sql(
        merge_audit_groups(data.audits), sql.CONSOLIDATE_AUDITS, data.folder
    )
    report_df = build_report_from_histories(
        data.audits, data.clockings, data.manager_paths
    )
    assert_matches_sql(report_df, sql.ATTENDANCE_REPORT, data.folder)


@pytest.mark.parametrize(
    "columns",
    ["action_name to_value action_time", "actor", "cascade_id from_value door"],
)
def test_skewed_merge_matches_default_merge_for_any_columns(data, crowd_keys, columns):
    audits_df = data.audits.withColumn("door", F.col("seq") % 7).select(
        "seq", *columns.split()
    )
    expected = bag(merge_by_available_keys(audits_df))
    crowd_keys()
    assert bag(merge_by_available_keys(audits_df)) == expected


def test_report_shuffles_each_input_once(data):
    plan = get_formatted_plan(
        build_report_from_histories(data.audits, data.clockings, data.manager_paths)
    )
    assert plan.count(") Exchange\n") == 3


def test_skewed_badge_spans_partitions_without_extra_shuffles_for_other_keys(
    spark, monkeypatch
):
    def make_skewed_history(table_name, staff_column, **extra_exprs):
        """Build a history where badge 9999 has a third of the rows, spread over many ``seq`` ranges."""
        column_exprs = {
            "seq": "number * 9973",
            staff_column: "if(number % 3 = 0, 9999, number % 500)",
            **extra_exprs,
        }
        numbered_df = make_dataframe(spark, table_name, {}).withColumn(
            "number", F.expr("explode(sequence(0L, 2999L))")
        )
        return numbered_df.withColumns(
            {column: F.expr(expr) for column, expr in column_exprs.items()}
        ).drop("number")

    audits_df = make_skewed_history(
        "audit_history", "cascade_id", actor="string(number % 700)"
    )
    clockings_df = make_skewed_history(
        "clock_history",
        "staff_no",
        clockings="string(number % 40)",
        comment_text="string(number % 7)",
    )
    input_dfs = audits_df, clockings_df, make_dataframe(spark, "manager_paths", {})
    expected = bag(build_report_from_histories(*input_dfs))

    monkeypatch.setattr(skew, "CROWD_ROWS", 400)
    report_df = build_report_from_histories(*input_dfs)
    assert bag(report_df) == expected
    row_partitions = collect_sorted_rows(
        report_df.withColumn("task", F.spark_partition_id()),
        "staff_no",
        "work_date",
        "task",
    )
    assert (
        len(
            {
                partition_id
                for *key, partition_id in row_partitions
                if key == [9999, MONDAY]
            }
        )
        >= 4
    )

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        non_skewed_plan = (
            report_df.select("*")
            ._jdf.queryExecution()
            .executedPlan()
            .children()
            .head()
            .treeString()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?!employee_id)(\w+)", non_skewed_plan
    )
    assert sorted(shuffle_keys) == ["cascade_id", "staff_no"]
