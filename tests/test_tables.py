"""Tests for table read consistency after successful, failed and interrupted writes."""

import itertools
import re
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftledger.schemas import DAY, NUMBER, schema
from shiftledger.session import materialize, get_shared_dir
from shiftledger.sources.staging import HadoopFileSystem
from shiftledger.sources.table import PartitionSpec
from tests.support import list_data_files, get_formatted_plan, collect_sorted_rows

TABLE_SCHEMA = schema(day=DAY, value=NUMBER)
APRIL_1 = date(2025, 4, 1)
APRIL_2 = date(2025, 4, 2)
MAY_1 = date(2025, 5, 1)
ROWS = [(None, 0), (APRIL_1, 1), (APRIL_2, 2), (MAY_1, 3)]


@pytest.fixture
def rows(spark):
    values_sql = ", ".join(
        f"(try_cast('{day}' as date), {value}L)" for day, value in ROWS
    )
    return spark.sql(f"select * from values {values_sql} as rows(day, value)")


def failing(rows):
    return rows.withColumn(
        "value", F.when(F.col("value") < 3, 9).otherwise(F.raise_error(F.lit("lost")))
    )


def test_missing_table_reads_as_empty_and_creation_is_idempotent(store, rows):
    table = store.table("t", TABLE_SCHEMA)
    assert (
        not table.exists()
        and table.read().schema == TABLE_SCHEMA
        and table.count() == 0
    )
    assert pq.read_table(table.ensure().location).column_names == TABLE_SCHEMA.names
    table.replace(rows)
    assert collect_sorted_rows(table.ensure().read()) == ROWS


def test_writes_conform_to_declared_schema(store, rows):
    table = store.table("t", TABLE_SCHEMA)
    table.replace(
        rows.select(F.lit("x").alias("note"), F.col("value").cast("int"), "day")
    )
    assert table.read().dtypes == [
        ("day", "date"),
        ("value", "bigint"),
        ("note", "string"),
    ]


@pytest.mark.parametrize(
    "layout", [None, PartitionSpec("day"), PartitionSpec("day", "month")]
)
def test_table_can_be_overwritten_from_itself_and_stays_plain_parquet(
    spark, store, rows, layout
):
    table = store.table("t", TABLE_SCHEMA, layout)
    table.replace(rows)
    table.replace(table.read().filter("value != 1"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.location), "day", "value")
        == ROWS[:1] + ROWS[2:]
    )


def test_failed_writes_preserve_existing_rows(store, rows):
    table = store.table("t", TABLE_SCHEMA, PartitionSpec("day"))
    history = store.growing_table("h", TABLE_SCHEMA)
    table.replace(rows)
    history.append(rows)
    for write in (
        table.replace,
        lambda _: table.rewrite_days([APRIL_1, MAY_1], failing),
        history.append,
    ):
        with pytest.raises(Exception, match="lost"):
            write(failing(table.read()))
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(history.read()) == ROWS
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_write_is_atomic_when_interrupted_at_any_rename(
    store, rows, monkeypatch, by_day
):
    def open_table():
        return store.table("t", TABLE_SCHEMA, PartitionSpec("day"))

    def transform(existing_df):
        return existing_df.filter("value != 1").replace(2, 20, "value")

    original_move = HadoopFileSystem.move
    versions = []
    for max_moves in itertools.count():
        table, remaining_moves = open_table(), iter(range(max_moves))
        table.replace(rows, {"version": "old"})
        with monkeypatch.context() as patch:
            patch.setattr(
                HadoopFileSystem,
                "move",
                lambda *args: (next(remaining_moves), original_move(*args)),
            )
            try:
                if by_day:
                    table.rewrite_days(
                        [APRIL_1, APRIL_2], transform, {"version": "new"}
                    )
                else:
                    table.replace(transform(table.read()), {"version": "new"})
                break
            except StopIteration:
                pass
        versions.append(open_table().notes["version"])
        expected = (
            ROWS if versions[-1] == "old" else [(None, 0), (APRIL_2, 20), (MAY_1, 3)]
        )
        assert collect_sorted_rows(open_table().read()) == expected
    assert versions[0] == "old" and set(versions[1:]) == {"new"}


@pytest.mark.parametrize("by_day", [False, True])
def test_plain_parquet_reader_sees_all_old_rows_after_any_failed_rename(
    spark, store, rows, monkeypatch, by_day
):
    table = store.table("t", TABLE_SCHEMA, PartitionSpec("day"))
    original_move = HadoopFileSystem.move
    table.replace(rows)
    new_df = rows.withColumn("value", F.col("value") + 10)

    def write():
        return (
            table.rewrite_days([day for day, _ in ROWS], lambda _: new_df)
            if by_day
            else table.replace(new_df)
        )

    for failure_index in itertools.count():
        move_counter = itertools.count(-failure_index)
        with monkeypatch.context() as patch:
            patch.setattr(
                HadoopFileSystem,
                "move",
                lambda *args: (1 / next(move_counter), original_move(*args)),
            )
            try:
                write()
                break
            except ZeroDivisionError:
                assert (
                    collect_sorted_rows(
                        spark.read.parquet(table.location), "day", "value"
                    )
                    == ROWS
                )
    assert failure_index >= 3
    assert collect_sorted_rows(
        spark.read.parquet(table.location), "day", "value"
    ) == collect_sorted_rows(new_df)


def test_only_writer_completes_interrupted_commit(store, rows, monkeypatch):
    table = store.table("t", TABLE_SCHEMA)
    original_move = HadoopFileSystem.move
    table.replace(rows)
    remaining_moves = iter(range(1))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            HadoopFileSystem,
            "move",
            lambda *args: (next(remaining_moves), original_move(*args)),
        )
        table.replace(rows.limit(0))
    read_only_table = replace(store, read_only=True).table("t", TABLE_SCHEMA)
    assert collect_sorted_rows(read_only_table.read()) == ROWS
    with pytest.raises(PermissionError):
        read_only_table.replace(rows)
    assert collect_sorted_rows(store.table("t", TABLE_SCHEMA).read()) == []


@pytest.mark.parametrize("period", [None, "week", "month"])
def test_rewrite_days_preserves_files_in_other_partitions(store, rows, period):
    table = store.table("t", TABLE_SCHEMA, PartitionSpec("day", period))
    table.replace(rows)
    files_before = list_data_files(table.location)
    table.rewrite_days(
        [None, APRIL_1], lambda existing_df: existing_df.filter("value > 1")
    )
    assert collect_sorted_rows(table.read()) == ROWS[2:]
    assert len(files_before & list_data_files(table.location)) == (1 if period else 2)


def test_unpartitioned_table_is_partitioned_on_first_rewrite(store, rows):
    table = store.table("t", TABLE_SCHEMA, PartitionSpec("day"))
    table.replace(rows, flat=True)
    assert collect_sorted_rows(table.read([MAY_1])) == ROWS[3:]
    table.rewrite_days([APRIL_1], lambda existing_df: existing_df.filter("value != 1"))
    assert collect_sorted_rows(table.read()) == ROWS[:1] + ROWS[2:]
    assert all(path.startswith("day=") for path in list_data_files(table.location))


def test_reading_days_prunes_partitions_and_row_groups(store, rows):
    history = store.growing_table("h", TABLE_SCHEMA, PartitionSpec("day", "month"))
    history.append(rows)
    plan = get_formatted_plan(history.read([APRIL_2]))
    assert re.search(r"PartitionFilters: .*day_month.* = 2025-04-01", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(day,2025-04-02\)", plan)
    assert collect_sorted_rows(history.read([None, APRIL_2])) == [ROWS[0], ROWS[2]]
    assert collect_sorted_rows(history.read([])) == []


def test_appends_track_row_counts_and_load_ids_and_allow_new_columns(store, rows):
    history = store.growing_table("h", TABLE_SCHEMA, PartitionSpec("day", "month"))
    batches = [
        rows,
        rows.limit(0),
        rows.filter("value = 3").withColumn("a.b c", F.lit("x")),
    ]
    assert list(map(history.append, batches)) == [4, 0, 1]
    assert (history.count(), list(history.loads())) == (5, [1, 2, 3])
    assert collect_sorted_rows(history.since(1)) == [(MAY_1, 3, "x")]
    assert collect_sorted_rows(history.read([MAY_1])) == [
        (MAY_1, 3, None),
        (MAY_1, 3, "x"),
    ]
    history.replace(history.read())
    assert (history.count(), list(history.loads())) == (5, [4])


def test_origin_is_copied_on_first_write_and_never_modified(store, rows, tmp_path):
    origin = str(tmp_path / "origin")
    rows.write.parquet(origin)
    files_before = list_data_files(origin)
    history = store.growing_table("h", TABLE_SCHEMA, origin=origin).ensure()
    assert history.append(rows) == 4 and history.count() == 8
    assert list_data_files(origin) == files_before


def test_materialize_writes_to_shared_dir(spark, rows):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(rows).inputFiles())
