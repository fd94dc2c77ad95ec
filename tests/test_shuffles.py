"""Tests that shuffles move only the required rows, in packed form, and that partition counts scale with table size."""

import re
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators import joins, shuffles
from shiftledger.operators.changes import diff_by_key, diff_rows
from shiftledger.operators.consolidate import merge_audit_groups, merge_clock_days
from shiftledger.operators.dedup import distinct_rows
from shiftledger.operators.report import join_report, build_report_by_day
from shiftledger.plans import sql
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset
from tests.builders import make_dataframe
from tests.support import assert_matches_sql, bag, get_formatted_plan


@pytest.fixture
def joins_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan of ``df``."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df.select("*"))
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def make_audits_and_clockings(spark, staff_count: int) -> tuple[DataFrame, DataFrame]:
    """Build synthetic audit and clocking DataFrames, each with one row per staff member."""
    audits_df = make_dataframe(
        spark,
        "audit_history",
        *({"cascade_id": staff_no} for staff_no in range(staff_count))
    )
    return audits_df, make_dataframe(
        spark,
        "clock_history",
        *({"staff_no": staff_no} for staff_no in range(staff_count))
    )


def test_text_packing_is_lossless_and_collision_free(spark):
    # Synthetic values covering both packing control characters and invalid UTF-8 bytes.
    values = [
        None,
        b"",
        b"a",
        b"\x1f",
        b"\x1e",
        b"a\x1f",
        b"\x1fa",
        b"\xc3",
        b"\xa9",
        "é😀\n".encode(),
    ]
    pairs = list(product(values, values))
    df = spark.createDataFrame(pairs * 2, "first binary, second binary").select(
        F.col("first").cast("string").alias("odd.name", metadata={"header": "Odd"}),
        F.col("second").cast("string"),
    )
    distinct_df = shuffles.with_packed_text(df, distinct_rows)
    assert distinct_df.schema["odd.name"] == df.schema["odd.name"]
    expected = {
        tuple(None if value is None else value.hex().upper() for value in pair): 1
        for pair in pairs
    }
    assert (
        bag(distinct_df.selectExpr("hex(`odd.name`) as first", "hex(second) as second"))
        == expected
    )


def test_merges_shuffle_packed_rows_and_scale_partition_count(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 3)
    audits_df, clockings_df = make_audits_and_clockings(spark, 60)
    for merged_df in (merge_audit_groups(audits_df), merge_clock_days(clockings_df)):
        (columns,) = get_shuffled_columns(merged_df)
        assert columns.isdisjoint({"actor", "staff_name"})
        partition_sizes = [
            size
            for _, size in merged_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 60 and max(partition_sizes) <= 3


def test_diff_rows_skips_shuffle_for_definitely_new_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "LISTED_CODES", 0)
    df = spark.range(999).selectExpr("id", "nullif(string(id % 3), '0') as text")
    changes_df = diff_rows(df.filter("id < 10"), df.filter("id >= 5"))
    assert count_shuffled_rows(changes_df) < 100
    expected = [*product(range(5), ["removed"]), *product(range(10, 999), ["added"])]
    assert bag(changes_df.select("id", "change_type")) == dict.fromkeys(expected, 1)


def test_report_by_day_shuffles_each_history_once(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(shuffles, "_FEWEST_ROWS_PER_SLICE", 1)
    data = Dataset(spark, awkward_tables)
    report_df = build_report_by_day(data.audits, data.clockings, data.manager_paths)
    assert all(awkward_tables in path for path in report_df.inputFiles())
    assert (
        len(
            [
                columns
                for columns in get_shuffled_columns(report_df)
                if "employee_id" not in columns
            ]
        )
        == 2
    )
    assert_matches_sql(report_df, sql.ATTENDANCE_REPORT, awkward_tables)


def test_report_by_day_splits_large_day_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "_FEWEST_ROWS_PER_SLICE", 1)
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 6)
    report_df = build_report_by_day(
        *make_audits_and_clockings(spark, 60),
        make_dataframe(spark, "manager_paths", {})
    )
    partition_sizes = [
        size for _, size in report_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 and len(partition_sizes) > 12


def test_diff_by_key_skips_shuffle_for_definitely_new_keys(
    spark, joins_shuffle, monkeypatch
):
    monkeypatch.setattr(joins, "LISTED_CODES", 0)
    old_df = spark.range(10).selectExpr(
        "nullif(id, 0) as key", "if(id < 2, 'old', 'same') as text"
    )
    changes_df = diff_by_key(
        old_df,
        spark.range(999).selectExpr("nullif(id, 0) as key", "'same' as text"),
        ["key"],
    )
    assert count_shuffled_rows(changes_df) < 100
    expected = [
        *product([None, 1], ["updated"]),
        *product(range(10, 999), ["inserted"]),
    ]
    assert bag(changes_df.select("key", "change_type")) == dict.fromkeys(expected, 1)


def test_join_report_shuffles_packed_rows_and_scales_partition_count(
    spark, monkeypatch
):
    audits_df, clockings_df = make_audits_and_clockings(spark, 60)
    merged_dfs = materialize(merge_audit_groups(audits_df)), materialize(
        merge_clock_days(clockings_df)
    )
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 6)
    report_df = join_report(*merged_dfs, make_dataframe(spark, "manager_paths", {}))
    assert all(
        "_packed" in columns or "employee_id" in columns
        for columns in get_shuffled_columns(report_df)
    )
    partition_sizes = [
        size for _, size in report_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 and max(partition_sizes) <= 3
