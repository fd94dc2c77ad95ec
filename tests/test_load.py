"""Tests for export ingestion and history table maintenance."""

from datetime import date

import pytest

from shiftledger.feeds import AUDITS, CLOCKINGS
from shiftledger.plans.drill import InjectedFailureError, inject_write_failure
from shiftledger.plans.history import archive_before, dedup_table
from shiftledger.plans.load import MalformedDateError, load_exports
from shiftledger.plans.replay import get_load_ledger, replay_backlog
from tests.builders import make_dataframe
from tests.support import list_data_files, collect_sorted_rows


def make_comment_rows(*comments):
    return [{"comment_text": comment} for comment in comments]


def load(store, *rows):
    (report,) = load_exports(
        store, {CLOCKINGS: make_dataframe(store.spark, "clock_export", *rows)}
    )
    return report


def arrived(table):
    return [
        comment
        for _, comment in collect_sorted_rows(table.read(), "seq", "comment_text")
    ]


def test_overlapping_loads_are_deduplicated_in_arrival_order(store):
    assert load(store, *make_comment_rows("b", None, "b")).rows_appended == 2
    initial_files = list_data_files(store.history(CLOCKINGS).location)
    assert load(store, *make_comment_rows("a", None, "")).rows_appended == 2
    assert load(store, *make_comment_rows("a", None, "")).rows_appended == 0
    assert arrived(store.history(CLOCKINGS)) == ["b", None, "a", ""]
    assert initial_files < list_data_files(store.history(CLOCKINGS).location)


def test_small_load_deduplicates_large_externally_written_history(spark, store):
    existing_df = make_dataframe(
        spark, "clock_history", *make_comment_rows(None, None, *map(str, range(100)))
    )
    existing_df.write.parquet(store.history(CLOCKINGS).location)
    report = load(store, *make_comment_rows("null", None, "5"))
    assert (report.rows_appended, report.repeats_removed) == (1, 1)
    assert arrived(store.history(CLOCKINGS)) == [None, *map(str, range(100)), "null"]
    assert "row_num" not in store.history(CLOCKINGS).read().columns


def test_arrival_order_is_preserved_for_extreme_seq_values(store):
    load(
        store,
        {"seq": 2**63 - 1, "comment_text": "b"},
        {"seq": -(2**63), "comment_text": "a"},
    )
    load(store, {"seq": -5, "comment_text": "c"})
    assert arrived(store.history(CLOCKINGS)) == ["a", "b", "c"]


def test_malformed_rows_are_quarantined_once_with_raw_values(store):
    for _ in range(2):
        report = load(store, {}, {"work_date": "31/02/25"}, {"work_date": "Total"})
        assert (report.rows_read, report.rows_quarantined, report.rows_kept) == (
            3,
            1,
            1,
        )
    quarantined_df = store.quarantine(CLOCKINGS).read()
    assert collect_sorted_rows(quarantined_df, "work_date", "clockings", "reason") == [
        ("31/02/25", "08:00 17:00", "malformed_date")
    ]


def test_strict_load_fails_before_either_feed_is_written(spark, store):
    exports = {
        CLOCKINGS: make_dataframe(spark, "clock_export", {}),
        AUDITS: make_dataframe(spark, "audit_export", {"item_date": "1/2"}),
    }
    with pytest.raises(MalformedDateError, match="1/2"):
        load_exports(store, exports, strict=True)
    assert not list_data_files(store.location)


def test_interrupted_replay_preserves_ledger_and_rerun_is_idempotent(spark, store):
    rows = [(3, "c"), (3, "a"), (1, "a"), (2, "b"), (2, "c")]
    backlog = [
        {"export_id": export_id, "comment_text": comment} for export_id, comment in rows
    ]
    raw_df = make_dataframe(
        spark, "clock_export", *backlog, {"export_id": 2, "work_date": "31/02/25"}
    )
    with pytest.raises(InjectedFailureError):
        replay_backlog(
            inject_write_failure(store, "clockings", "append"), CLOCKINGS, raw_df
        )
    assert [replay_backlog(store, CLOCKINGS, raw_df) for _ in range(2)] == [2, 0]
    assert arrived(store.history(CLOCKINGS)) == ["a", "c"]
    ledger = collect_sorted_rows(
        get_load_ledger(store, CLOCKINGS).read(), "export_id", "status", "rows_appended"
    )
    assert ledger == [(1, "loaded", 1), (2, "refused", 0), (3, "loaded", 1)]


def test_table_with_arbitrary_schema_is_deduplicated_in_place(spark, store):
    table = store.table("any")
    spark.range(5).selectExpr(
        "id as row_num", "nullif(id % 2, 0) as `a.b`"
    ).write.parquet(table.location)
    first_run = dedup_table(table)
    second_run = dedup_table(table)
    assert (first_run.rows_before, first_run.rows_after, first_run.dropped_row_num) == (
        5,
        2,
        True,
    )
    assert (second_run.rows_removed, second_run.dropped_row_num) == (0, False)
    assert collect_sorted_rows(spark.read.parquet(table.location)) == [(None,), (1,)]


def test_interrupted_archive_recovers_without_data_loss_or_duplicates(spark, store):
    cutoff = date(2025, 4, 6)
    days = [None, date(2025, 4, 5), date(2025, 4, 5), cutoff]
    store.history(CLOCKINGS).replace(
        make_dataframe(spark, "clock_history", *({"work_date": day} for day in days))
    )
    with pytest.raises(InjectedFailureError):
        archive_before(
            inject_write_failure(store, "clockings", "replace"), CLOCKINGS, cutoff
        )
    for _ in range(2):
        assert archive_before(store, CLOCKINGS, cutoff) == 0
        assert collect_sorted_rows(
            spark.read.parquet(store.history(CLOCKINGS).location), "seq"
        ) == [(4,)]
        archived_rows = collect_sorted_rows(
            store.archive(CLOCKINGS).read(), "seq", "financial_year"
        )
        assert archived_rows == [(1, None), (2, "2024-2025"), (3, "2024-2025")]
