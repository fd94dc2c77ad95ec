"""Streaming ingestion of export rows into the history tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.feeds import AUDITS, CLOCKINGS, Feed
from shiftledger.plans.history import HistoryMetadata
from shiftledger.plans.load import (
    WIDEST_SEQ_SPAN,
    Batch,
    dedup_history_and_append,
    append_new_rows,
    inspect_batch,
    get_effective_cutoff,
    load_batch,
    quarantine_malformed,
)
from shiftledger.session import run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.streaming.runner import replay_as_streams, start_stream


def load_micro_batch(
    store: Store, feed: Feed, raw: DataFrame, *, exact_order: bool
) -> int:
    """Clean a micro-batch, quarantine malformed rows, append new rows and return the appended row count.

    Streamed rows are ordered after the rows stored before the stream started, and among themselves by source
    ``seq``, regardless of which batch they arrive in. The history reserves 2^48 sequence numbers for this, centred
    on the first batch. A batch outside that range is ordered after all existing rows, so any ``seq`` can be loaded.
    With ``exact_order``, a duplicate that arrives with a lower ``seq`` is appended again, so that merges use its
    earliest position.
    """
    batch = inspect_batch(feed, raw, get_effective_cutoff(store, feed))
    steps = [
        partial(_append_in_stream_order, exact_order=exact_order),
        partial(quarantine_malformed, stable_seq=True),
    ]
    rows_appended, _ = run_concurrently(
        store.spark, lambda step: step(store, batch), steps
    )
    store.gather_recent_loads(feed)
    return rows_appended


def _append_in_stream_order(store: Store, batch: Batch, exact_order: bool) -> int:
    if not batch.rows_kept:
        return 0
    seq_headroom = WIDEST_SEQ_SPAN - (batch.last_seq - batch.first_seq + 1)
    if seq_headroom < 0:
        return load_batch(store, batch).rows_appended

    history = store.history(batch.feed)
    metadata = HistoryMetadata.completed(history)
    range_start = metadata.stream_start
    target_seq = batch.first_seq + metadata.stream_shift
    needs_new_range = (
        range_start is None
        or not range_start <= target_seq <= range_start + seq_headroom
    )
    if needs_new_range:
        range_start = metadata.next_seq
        target_seq = metadata.next_seq + seq_headroom // 2
    out_of_order = exact_order and target_seq < metadata.next_seq
    resequenced_df = batch.cleaned.withColumn(
        "seq", F.col("seq") - batch.first_seq + target_seq
    )
    updated_metadata = metadata.changed(
        distinct=(needs_new_range or metadata.distinct) and not out_of_order,
        next_seq=max(
            metadata.next_seq, batch.last_seq - batch.first_seq + target_seq + 1
        ),
        stream_start=range_start,
        stream_shift=target_seq - batch.first_seq,
    )
    if needs_new_range and not metadata.distinct:
        return dedup_history_and_append(
            history, batch, resequenced_df, range_start, updated_metadata
        )
    return append_new_rows(
        history, batch, resequenced_df, updated_metadata, overtaking=out_of_order
    )


def start_ingest(
    store: Store, feed: Feed, raw: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends rows from ``raw`` that are not already in the feed's history."""
    process_batch = partial(load_micro_batch, store, feed, exact_order=False)
    return start_stream(store, f"ingest_{feed.table}", raw, process_batch, every)


def stream_ingest_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit export into a copy of the audit history, and return the rows that were appended."""
    return _stream_appended_rows(Dataset(spark, data_dir), AUDITS)


def stream_ingest_clockings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clock export into a copy of the clock history, and return the rows that were appended."""
    return _stream_appended_rows(Dataset(spark, data_dir), CLOCKINGS)


def _stream_appended_rows(dataset: Dataset, feed: Feed) -> DataFrame:
    store = dataset.new_store(feed)
    export_df = dataset.export(feed)
    history = store.history(feed)
    baseline_load = history.last_load
    replay_as_streams([export_df], lambda raw: start_ingest(store, feed, raw))
    return (
        feed.derive(history.since(baseline_load))
        .select(*feed.history_schema.names)
        .drop("seq")
    )
