"""Streaming ingestion from the file store, loading each workbook once as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftledger.feeds import FEEDS
from shiftledger.functions.dates import parse_short_date
from shiftledger.operators.ordering import number_rows
from shiftledger.plans.history import append_if_absent
from shiftledger.plans.load import load_exports
from shiftledger.schemas import CUTOFF, DAY, NUMBER, TEXT, schema
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.landing import filter_delivered_files, classify_export_files
from shiftledger.sources.store import Store
from shiftledger.sources.table import History
from shiftledger.sources.workbooks import (
    validate_files,
    extract_export_rows,
    read_sheet_chunks,
)
from shiftledger.streaming.runner import replay_as_streams, start_stream

FILE_LEDGER = schema(
    file_id=NUMBER,
    kind=TEXT,
    status=TEXT,
    rows_read=NUMBER,
    rows_kept=NUMBER,
    first_day=DAY,
    last_day=DAY,
)


def file_ledger(store: Store) -> History:
    """Return the ledger table, which has one row per received export file, whether loaded or rejected."""
    return store.growing_table("file_ledger", FILE_LEDGER)


def build_ledger_entries(sheets_df: DataFrame) -> DataFrame:
    """Return each file's validation status and, for valid files, its row counts and work date range."""
    audits_df, clockings_df = (
        extract_export_rows(feed, sheets_df).select(
            "file_id",
            F.lit(feed.kind).alias("kind"),
            parse_short_date(feed.day).alias("day"),
        )
        for feed in FEEDS
    )
    retained_date = F.when(F.col("day") >= F.lit(CUTOFF), F.col("day"))
    stats_df = (
        audits_df.union(clockings_df)
        .groupBy("file_id", "kind")
        .agg(
            F.count("*").alias("rows_read"),
            F.count(retained_date).alias("rows_kept"),
            F.min(retained_date).alias("first_day"),
            F.max(retained_date).alias("last_day"),
        )
    )
    return (
        validate_files(sheets_df)
        .join(stats_df, ["file_id", "kind"], "left")
        .select(*FILE_LEDGER.names)
        .fillna(0)
    )


def start_landing(
    store: Store, files: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads the exports in ``files`` into the history tables, in upload order.

    A file is recorded in the ledger only after its rows are stored. Rejected files are recorded with their status.
    """

    def process_batch(batch_df: DataFrame) -> None:
        exports_df = classify_export_files(filter_delivered_files(batch_df))
        uploads_df = exports_df.groupBy("file_id", "kind").agg(
            F.min("uploaded_at").alias("uploaded_at")
        )
        ranks_df = number_rows(
            uploads_df, ["uploaded_at", "file_id"], "file_no", within=["kind"]
        ).drop("uploaded_at")
        decoded_df = materialize(
            read_sheet_chunks(exports_df.select("file_id", "kind", "file_bytes"))
        )
        sheets_df = decoded_df.join(ranks_df, ["file_id", "kind"])
        load_exports(
            store, {feed: extract_export_rows(feed, sheets_df) for feed in FEEDS}
        )
        append_if_absent(
            file_ledger(store), build_ledger_entries(sheets_df), ["file_id", "kind"]
        )
        file_ledger(store).gather_recent_loads()
        for feed in FEEDS:
            store.gather_recent_loads(feed)

    return start_stream(store, "landing", files, process_batch, every)


def stream_landing_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into an empty store in upload order, and return the file ledger."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    replay_as_streams(
        [dataset.landing_files],
        lambda files: start_landing(store, files),
        order="uploaded_at",
    )
    return file_ledger(store).read()
