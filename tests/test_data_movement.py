"""Tests that jobs on large tables avoid unnecessary shuffles and broadcasts without changing their results."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shiftledger.analytics import hours
from shiftledger.analytics.sql import HOURLY_STAFFING
from shiftledger.feeds import CLOCKINGS
from shiftledger.operators import joins, report, skew
from shiftledger.operators.dedup import deduplicate_mostly_unique, distinct_rows
from shiftledger.operators.graphs import strongly_connected_components
from shiftledger.operators.ordering import assign_seq
from shiftledger.plans import (
    backfill,
    catalog,
    deliveries,
    drill,
    load,
    replay,
    retention,
    sql,
    verify,
)
from shiftledger.plans.load import (
    get_dedup_columns,
    inspect_batch,
    read_match_candidates,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.streaming import ingest, merged
from shiftledger.streaming.sql import STREAM_ATTENDANCE_REPORT, STREAM_INGEST_CLOCKINGS
from tests.builders import (
    AUDIT_HEADERS,
    CLOCK_HEADERS,
    make_dataframe,
    make_workbook,
    write_tables,
)
from tests.support import assert_matches_sql, bag, get_formatted_plan


class ParquetWriteRecorder(list):
    """Records the output path and query plan of each Parquet write."""

    def regathered(self) -> list[str]:
        """Return the names of tables rebalanced before writing, with one entry per rebalanced write."""
        return sorted(
            path.split("_staging/")[1].split("/")[0]
            for path, plan in self
            if "REBALANCE" in plan
        )


@pytest.fixture
def writes(monkeypatch) -> ParquetWriteRecorder:
    recorder = ParquetWriteRecorder()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        recorder.append((path, get_formatted_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorder


@pytest.fixture
def overfull_filters(monkeypatch):
    """Force every key set to use a saturated filter with a high false-positive rate."""
    monkeypatch.setattr(joins, "LISTED_CODES", 0)
    monkeypatch.setattr(joins, "CODES_PER_WORD", 30)


@pytest.fixture
def nothing_measures_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_key_filter_avoids_shuffle(spark, nothing_measures_small):
    df = spark.range(200_000).toDF("odd.name")
    batch_df = df.filter("`odd.name` < 50000")
    key_filter = joins.build_key_filter(
        batch_df.select(joins.hash_keys(batch_df, df.columns)), 50_000
    )
    matched_df = key_filter.keep(df, df.columns)
    unmatched_df = key_filter.drop(df, df.columns)
    assert ") Exchange" not in get_formatted_plan(matched_df) + get_formatted_plan(
        unmatched_df
    )
    assert unmatched_df.filter("`odd.name` < 50000").isEmpty()
    assert 200_000 - unmatched_df.count() == matched_df.count() < 60_000


def test_hash_collisions_are_not_treated_as_duplicates(spark, overfull_filters):
    exprs = (
        "elt(int(id % 4) + 1, null, 'null', '', string(id)) as text",
        "double(id % 3) as unhashed",
    )
    df = spark.range(200).selectExpr("id as seq", *exprs)
    assert bag(deduplicate_mostly_unique(df)) == bag(distinct_rows(df))


def test_report_by_day_handles_skewed_keys_and_large_lookup(
    spark, awkward_tables, overfull_filters, monkeypatch
):
    monkeypatch.setattr(report, "BROADCAST_PATHS", 0)
    monkeypatch.setattr(skew, "crowded_keys", lambda df, keys: F.xxhash64(*keys) > 0)
    dataset = Dataset(spark, awkward_tables)
    result_df = report.build_report_by_day(
        dataset.audits, dataset.clockings, dataset.manager_paths
    )
    assert_matches_sql(result_df, sql.ATTENDANCE_REPORT, awkward_tables)


def test_strongly_connected_components_avoids_broadcast(spark, writes):
    edges_df = spark.sql(
        "select * from values (1, 2), (2, 1), (2, 3) as edges(source, target)"
    )
    assert set(
        bag(strongly_connected_components(edges_df).select("source", "target"))
    ) == {(1, 2), (2, 1)}
    assert writes and not any("Broadcast" in plan for _, plan in writes)


@pytest.fixture
def one_day(tmp_path) -> str:
    """Write one synthetic staff day with duplicate history rows and one new row per export and workbook."""
    audit_row = [
        "08/04/24",
        "10 Apr 2024, 09:00:00",
        "M2",
        "Ash Lee [7]",
        "Add",
        None,
        "1200",
    ]
    clock_row = ["Ash Lee", "7", "Ops", "P1", "08/04/24", "09:00", None]
    return write_tables(
        tmp_path / "tables",
        audit_history=[{}, {}],
        clock_history=[{}, {}],
        audit_export=[{"actor": "M2"}],
        clock_export=[{"clockings": "09:00"}],
        manager_paths=[{}],
        landing_files=[
            {
                "file_name": "__audit__.xlsx",
                "file_bytes": make_workbook(AUDIT_HEADERS, audit_row),
            },
            {
                "file_name": "__clock__.xlsx",
                "file_bytes": make_workbook(CLOCK_HEADERS, clock_row),
            },
        ],
    )


def test_restarted_run_rebalances_only_appended_rows(spark, one_day, writes):
    row_counts = dict(
        drill.daily_run_restart(spark, one_day)
        .select("table_name", "row_count")
        .collect()
    )
    assert row_counts == {
        "audits": 2,
        "clockings": 2,
        "audits_cleaned": 2,
        "clockings_cleaned": 1,
        "joined": 2,
    }
    assert writes.regathered() == ["audits", "audits", "clockings"]


def test_withdrawal_avoids_rebalance(spark, awkward_tables, overfull_filters, writes):
    result_df = deliveries.withdraw_exports(spark, awkward_tables)
    assert_matches_sql(result_df, sql.WITHDRAW_EXPORTS, awkward_tables)
    assert writes.regathered() == []


def test_streaming_report_avoids_rebalance(spark, one_day, writes):
    result_df = merged.stream_attendance_report(spark, one_day)
    assert_matches_sql(result_df, STREAM_ATTENDANCE_REPORT, one_day)
    assert writes.regathered() == []


def test_store_verification_shuffles_only_one_join_and_checksums(
    spark, one_day, writes
):
    result_df = verify.days_outdated_by_load(spark, one_day)
    assert_matches_sql(result_df, sql.DAYS_OUTDATED_BY_LOAD, one_day)
    assert get_formatted_plan(result_df.select("*")).count(") Exchange\n") <= 5
    assert writes.regathered() == []


def test_erase_leavers_avoids_rebalance(spark, one_day, writes):
    result_df = retention.erase_leavers(spark, one_day)
    assert_matches_sql(result_df, sql.ERASE_LEAVERS, one_day)
    assert writes.regathered() == []


def test_assign_seq_preserves_order_without_shuffle(
    spark, tmp_path, nothing_measures_small
):
    spark.range(6, numPartitions=2).write.parquet(str(tmp_path / "table"))
    sequenced_df = assign_seq(spark.read.parquet(str(tmp_path / "table")))
    assert ") Exchange" not in get_formatted_plan(sequenced_df)
    assert [row.id for row in sequenced_df.orderBy("seq").collect()] == list(range(6))


def test_report_as_of_avoids_rebalance(spark, awkward_tables, overfull_filters, writes):
    result_df = deliveries.report_as_of(spark, awkward_tables)
    assert_matches_sql(result_df, sql.REPORT_AS_OF, awkward_tables)
    assert writes.regathered() == []


def test_backfill_avoids_rebalance(spark, one_day, writes):
    files_df = backfill.backfill_stray_exports(spark, one_day)
    assert bag(files_df.select("kind", "rows_appended")) == {
        ("audit", 1): 1,
        ("clock", 1): 1,
    }
    assert writes.regathered() == []


def test_publishing_catalog_tables_avoids_rebalance(spark, one_day, writes):
    result_df = catalog.publish_named_tables(spark, one_day)
    assert_matches_sql(result_df, sql.PUBLISH_NAMED_TABLES, one_day)
    assert writes.regathered() == []


def test_staffing_partition_count_scales_with_history_size(
    spark, awkward_tables, monkeypatch
):
    clockings_df = Dataset(spark, awkward_tables).clockings
    monkeypatch.setattr(hours, "CLOCKINGS_PER_TASK", clockings_df.count() // 20)
    staffing_df = hours.compute_staffing_levels(clockings_df)
    assert staffing_df.rdd.getNumPartitions() >= 20
    assert_matches_sql(staffing_df, HOURLY_STAFFING, awkward_tables)


def test_replay_avoids_rebalance(spark, one_day, overfull_filters, writes):
    result_df = replay.replay_exports(spark, one_day)
    assert_matches_sql(result_df, sql.REPLAY_EXPORTS, one_day)
    assert writes.regathered() == []


def test_large_batch_prunes_history_to_match_candidates(spark, store):
    history = store.history(CLOCKINGS)
    history.append(
        make_dataframe(
            spark, "clock_history", *({"staff_no": staff_no} for staff_no in range(40))
        )
    )
    raw_df = make_dataframe(
        spark,
        "clock_export",
        *({"staff_no": str(staff_no)} for staff_no in range(30, 50)),
    )
    batch = inspect_batch(CLOCKINGS, raw_df)
    dedup_columns = get_dedup_columns(CLOCKINGS, batch.cleaned)
    assert (
        read_match_candidates(history, batch, batch.cleaned, dedup_columns).count()
        == 10
    )


def test_backfill_numbers_decoded_sheets_without_shuffle(
    spark, one_day, nothing_measures_small, writes
):
    files_df = backfill.backfill_stray_exports(spark, one_day)
    assert bag(files_df.select("kind", "rows_kept", "rows_appended")) == {
        ("audit", 1, 1): 1,
        ("clock", 1, 1): 1,
    }
    (decode_plan,) = [plan for _, plan in writes if "MapInArrow" in plan]
    assert "BroadcastHashJoin" in decode_plan and "SortMergeJoin" not in decode_plan


def test_replay_shuffles_once_for_dedup_and_once_for_numbering(
    spark, one_day, nothing_measures_small, writes
):
    assert_matches_sql(
        replay.replay_exports(spark, one_day), sql.REPLAY_EXPORTS, one_day
    )
    numbering_plans = [
        plan for _, plan in writes if "rangepartitioning(_arrival" in plan
    ]
    assert [plan.count(") Exchange\n") for plan in numbering_plans] == [2, 2]


def test_large_micro_batch_is_shuffled_once(spark, awkward_tables, writes, monkeypatch):
    monkeypatch.setattr(load, "LARGE_BATCH_ROWS_PER_CORE", 0)
    assert_matches_sql(
        ingest.stream_ingest_clockings(spark, awkward_tables),
        STREAM_INGEST_CLOCKINGS,
        awkward_tables,
    )
    load_plans = [plan for path, plan in writes if "_staging/clockings/" in path]
    assert [plan.count(") Exchange\n") for plan in load_plans] == [1, 1, 1]
