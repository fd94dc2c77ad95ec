"""Tests that streaming results are independent of arrival order, micro-batch boundaries and mid-batch failures."""

import itertools
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, CLOCKINGS, FEEDS
from shiftledger.plans.sql import INGEST_AUDITS, INGEST_CLOCKINGS
from shiftledger.sources.dataset import Dataset
from shiftledger.streaming import activity, alerts, sql
from shiftledger.streaming.ingest import (
    load_micro_batch,
    start_ingest,
    stream_ingest_clockings,
)
from shiftledger.streaming.landing import (
    file_ledger,
    start_landing,
    stream_landing_workbooks,
)
from shiftledger.streaming.merged import start_merge_stream, start_report_stream
from tests.builders import (
    CLOCK_HEADERS,
    MONDAY,
    make_dataframe,
    make_workbook,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows

FEED_KINDS = [feed.kind for feed in FEEDS]


@pytest.fixture
def data(spark, awkward_tables):
    return Dataset(spark, awkward_tables)


@pytest.fixture
def stream_roughly(spark, tmp_path):
    """Stream inputs in two out-of-order batches, fail the second just before it commits ``table_name``, and restart."""

    def run(store, table_name, start_query, *input_dfs):
        def inject_failure(table, kind):
            if table.name == table_name:
                raise RuntimeError("stopped on purpose")

        input_dirs = [
            str(tmp_path / f"inbox{index}") for index in range(len(input_dfs))
        ]
        for parity in (1, 0):
            for df, input_dir in zip(input_dfs, input_dirs):
                df.filter(F.pmod(df.columns[0], 2) == parity).write.mode(
                    "append"
                ).parquet(input_dir)
            streams = [
                spark.readStream.schema(df.schema).parquet(input_dir)
                for df, input_dir in zip(input_dfs, input_dirs)
            ]
            if parity == 0:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start_query(
                        replace(store, before_publish=inject_failure), *streams
                    ).awaitTermination()
            start_query(store, *streams).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("feed", "loaded"),
    [(AUDITS, INGEST_AUDITS), (CLOCKINGS, INGEST_CLOCKINGS)],
    ids=FEED_KINDS,
)
def test_ingest(data, stream_roughly, feed, loaded):
    store = data.new_store(feed)
    stream_roughly(
        store,
        feed.table,
        lambda store, raw_df: start_ingest(store, feed, raw_df),
        data.export(feed),
    )
    history_df = store.history(feed).read()
    assert_matches_sql(
        history_df.drop("seq"),
        f"SELECT * EXCLUDE (is_new) FROM ({loaded})",
        data.folder,
    )
    assert history_df.select("seq").distinct().count() == history_df.count()
    assert store.quarantine(feed).count() == 4


@pytest.mark.parametrize(
    ("feed", "merged"),
    [(AUDITS, sql.STREAM_AUDIT_GROUPS), (CLOCKINGS, sql.STREAM_CLOCK_DAYS)],
    ids=FEED_KINDS,
)
def test_merged_tables(data, stream_roughly, feed, merged):
    store = data.new_store()
    table = store.merged(feed)
    stream_roughly(
        store,
        table.name,
        lambda store, raw_df: start_merge_stream(store, feed, raw_df),
        data.export(feed),
    )
    assert_matches_sql(table.read(), merged, data.folder)


def test_extreme_seq_values_load_and_nearby_values_stay_ordered_across_batches(
    spark, store
):
    large_seq = 5 * 10**18
    for batch in (
        [large_seq],
        [large_seq - 10**9],
        [-large_seq, large_seq + 1],
        [-(2**63)],
        [2**63 - 1],
    ):
        batch_df = make_dataframe(
            spark,
            "clock_export",
            *({"seq": seq, "comment_text": str(seq)} for seq in batch),
        )
        assert load_micro_batch(store, CLOCKINGS, batch_df, exact_order=True) == len(
            batch
        )
    stored_order = [
        int(seq)
        for _, seq in collect_sorted_rows(
            store.history(CLOCKINGS).read(), "seq", "comment_text"
        )
    ]
    assert stored_order == [
        large_seq - 10**9,
        large_seq,
        -large_seq,
        large_seq + 1,
        -(2**63),
        2**63 - 1,
    ]


def test_replay_supports_full_seq_range(spark, tmp_path):
    rows = [{"seq": sign * 5 * 10**18, "staff_no": str(sign)} for sign in (-1, 1)]
    appended_df = stream_ingest_clockings(
        spark, write_tables(tmp_path, clock_export=rows)
    )
    assert collect_sorted_rows(appended_df, "staff_no") == [(-1,), (1,)]


def test_report(data, stream_roughly):
    def start_query(store, *raw_dfs):
        return start_report_stream(store, *raw_dfs, data.manager_paths)

    store = data.new_store(*FEEDS)
    stream_roughly(store, "clockings", start_query, *map(data.export, FEEDS))
    assert_matches_sql(store.report.read(), sql.STREAM_ATTENDANCE_REPORT, data.folder)


def test_hourly_actions(data, store, stream_roughly):
    stream_roughly(
        store, "hourly_actions", activity.start_hourly_actions, data.export(AUDITS)
    )
    counts_df = activity.hourly_actions(store).read().drop("action_day")
    assert_matches_sql(counts_df, sql.STREAM_HOURLY_ACTIONS, data.folder)


def test_actor_sessions(data, store, stream_roughly):
    stream_roughly(
        store, "actor_slots", activity.start_actor_slots, data.export(AUDITS)
    )
    sessions_df = activity.sessionize_actor_slots(activity.actor_slots(store).read())
    assert_matches_sql(sessions_df, sql.STREAM_ACTOR_SESSIONS, data.folder)


def test_punch_alerts(data, store, stream_roughly):
    stream_roughly(
        store, "missing_punch_alerts", alerts.start_punch_alerts, data.export(CLOCKINGS)
    )
    assert_matches_sql(
        alerts.open_alerts(store).read(), sql.STREAM_MISSING_PUNCH_ALERTS, data.folder
    )


def test_each_workbook_is_loaded_and_recorded_exactly_once(
    spark, store, stream_roughly, tmp_path
):
    staff_numbers = map(str, itertools.count())

    def make_clock_workbook(*days):
        return make_workbook(
            CLOCK_HEADERS,
            *([None, next(staff_numbers), None, None, day] for day in days),
        )

    contents = [
        make_clock_workbook("8/4/24", "31/02/25", "1/1/24"),
        make_clock_workbook("8/4/24", "8/4/24"),
        b"",
        make_clock_workbook(),
    ]
    tables = write_tables(
        tmp_path / "tables",
        landing_files=[{"file_bytes": content} for content in contents],
    )
    expected_ledger = [
        (1, "clock", "ok", 3, 1, MONDAY, MONDAY),
        (2, "clock", "ok", 2, 2, MONDAY, MONDAY),
        (3, "clock", "unreadable", 0, 0, None, None),
        (4, "clock", "ok", 0, 0, None, None),
    ]
    stream_roughly(
        store, "file_ledger", start_landing, Dataset(spark, tables).landing_files
    )
    assert collect_sorted_rows(file_ledger(store).read()) == expected_ledger
    assert collect_sorted_rows(store.history(CLOCKINGS).read(), "staff_no") == [
        (0,),
        (3,),
        (4,),
    ]
    assert (
        collect_sorted_rows(stream_landing_workbooks(spark, tables)) == expected_ledger
    )
