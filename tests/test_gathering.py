"""Tests that compaction keeps the partition count low for tables with streaming appends."""

from datetime import date
from functools import partialmethod
from pathlib import Path

import pytest

from shiftledger.feeds import CLOCKINGS
from shiftledger.sources.staging import HadoopFileSystem
from shiftledger.sources.table import History
from shiftledger.streaming import activity, alerts
from shiftledger.streaming.ingest import load_micro_batch
from shiftledger.streaming.runner import replay_as_streams
from tests.builders import make_dataframe
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture
def every_third_load(monkeypatch):
    monkeypatch.setattr(
        History,
        "gather_recent_loads",
        partialmethod(History.gather_recent_loads, fan_in=3),
    )


def append(spark, history, load_no):
    history.append(
        make_dataframe(
            spark,
            "clock_history",
            {"seq": load_no, "work_date": date(2024, load_no, 1)},
        ),
        {"at": load_no},
    )


def folders(history):
    return sorted(path.name for path in Path(history.location).iterdir())


def test_loads_are_compacted_in_tiers(spark, store):
    history = store.history(CLOCKINGS)
    append(spark, history, 1)
    initial_files = list_data_files(history.location)
    for load_no in range(2, 11):
        append(spark, history, load_no)
        history.gather_recent_loads(fan_in=3)
    assert folders(history) == [
        "load_no=1",
        "load_no=10",
        "load_no=9",
    ] and initial_files < list_data_files(history.location)
    assert collect_sorted_rows(history.read(), "seq") == [
        (seq,) for seq in range(1, 11)
    ]
    assert (
        history.count(),
        history.notes,
        collect_sorted_rows(history.since(9), "seq"),
    ) == (10, {"at": 10}, [(10,)])


def test_failed_compaction_preserves_all_loads(spark, store, monkeypatch):
    history = store.history(CLOCKINGS)
    original_move = HadoopFileSystem.move
    for load_no in (1, 2, 3):
        append(spark, history, load_no)

    def failing_move(fs, source, target):
        if source.endswith("ready-entries/load_no=3"):
            raise OSError("The storage went away.")
        original_move(fs, source, target)

    monkeypatch.setattr(HadoopFileSystem, "move", failing_move)
    with pytest.raises(OSError):
        history.gather_recent_loads(fan_in=3)
    assert collect_sorted_rows(
        spark.read.parquet(history.location), "load_no", "seq"
    ) == [(1, 1), (2, 2), (3, 3)]


def test_recent_quarantine_loads_are_compacted_into_one_file(
    spark, store, every_third_load
):
    for seq in (1, 2, 3):
        malformed_df = make_dataframe(
            spark, "clock_export", {"seq": seq, "work_date": "31/02/25"}
        )
        load_micro_batch(store, CLOCKINGS, malformed_df, exact_order=False)
    quarantine = store.quarantine(CLOCKINGS)
    assert folders(quarantine) == ["load_no=1", "load_no=3"]
    assert len(list_data_files(f"{quarantine.location}/load_no=3")) == 1
    assert collect_sorted_rows(quarantine.read(), "seq") == [(1,), (2,), (3,)]


def test_seen_actions_are_deduplicated_after_compaction(spark, store, every_third_load):
    export_df = make_dataframe(
        spark,
        "audit_export",
        {"actor": "M1"},
        {"actor": "M2"},
        {"actor": "M3"},
        {"actor": "M2"},
    )
    replay_as_streams(
        [export_df],
        lambda raw_df: activity.start_hourly_actions(store, raw_df),
        deliveries=4,
    )
    assert folders(store.growing_table("hourly_actions_seen")) == [
        "load_no=1",
        "load_no=3",
        "load_no=4",
    ]
    assert collect_sorted_rows(activity.hourly_actions(store).read(), "actions") == [
        (3,)
    ]


def test_punch_versions_are_compacted(spark, store, every_third_load):
    export_df = make_dataframe(
        spark,
        "clock_export",
        *({"clockings": punch} for punch in ("08:00", "08:05", "08:10")),
    )
    replay_as_streams(
        [export_df], lambda raw_df: alerts.start_punch_alerts(store, raw_df)
    )
    assert folders(alerts.punch_versions(store)) == ["load_no=1", "load_no=3"]
    assert collect_sorted_rows(
        alerts.open_alerts(store).read(), "clockings", "versions"
    ) == [("0810", 3)]
