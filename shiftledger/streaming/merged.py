"""Incremental updates to the merged tables and the report from streamed export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.feeds import AUDITS, CLOCKINGS, FEEDS, Feed
from shiftledger.plans.incremental import merged_groups, reported_days
from shiftledger.session import run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.streaming.ingest import load_micro_batch
from shiftledger.streaming.runner import replay_as_streams, start_stream


def start_merge_stream(
    store: Store, feed: Feed, raw_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Ingest the stream ``raw_df`` and upsert the affected groups into the merged table after each micro-batch."""

    def load_and_merge(batch_df: DataFrame) -> None:
        load_micro_batch(store, feed, batch_df, exact_order=True)
        merged_groups(store, feed).catch_up()

    return start_stream(store, f"merge_{feed.table}", raw_df, load_and_merge, every)


def start_report_stream(
    store: Store,
    audits_df: DataFrame,
    clockings_df: DataFrame,
    lookup: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest both streams and refresh the affected report days after each micro-batch.

    The streams advance independently but are sources of the same query, so the report has a single writer.
    """

    def load_and_refresh_report(batch_df: DataFrame) -> None:
        def load_feed(feed: Feed) -> int:
            raw_df = batch_df.filter(F.col(feed.kind).isNotNull()).select(
                f"{feed.kind}.*"
            )
            return load_micro_batch(store, feed, raw_df, exact_order=True)

        run_concurrently(store.spark, load_feed, FEEDS)
        reported_days(store, lookup).catch_up()

    combined_df = audits_df.select(F.struct("*").alias(AUDITS.kind)).unionByName(
        clockings_df.select(F.struct("*").alias(CLOCKINGS.kind)),
        allowMissingColumns=True,
    )
    return start_stream(store, "report", combined_df, load_and_refresh_report, every)


def stream_clock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clock export into an empty store, and return its merged staff days."""
    return _stream_merged_groups(Dataset(spark, data_dir), CLOCKINGS)


def stream_audit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit export into an empty store, and return its merged audit groups."""
    return _stream_merged_groups(Dataset(spark, data_dir), AUDITS)


def _stream_merged_groups(dataset: Dataset, feed: Feed) -> DataFrame:
    store = dataset.new_store(period="week")
    export_df = dataset.export(feed)
    replay_as_streams(
        [export_df], lambda raw_df: start_merge_stream(store, feed, raw_df)
    )
    return store.merged(feed).read()


def stream_attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both exports into copies of the history tables, and return the incrementally updated report."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(*FEEDS, period="week")
    export_dfs = [dataset.export(feed) for feed in FEEDS]
    replay_as_streams(
        export_dfs,
        lambda *streams: start_report_stream(store, *streams, dataset.manager_paths),
    )
    return store.report.read()
