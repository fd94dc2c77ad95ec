"""Workbook ingestion: select and validate landing files, then parse them into raw export rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, CLOCKINGS, FEEDS, Feed
from shiftledger.functions.columns import quoted
from shiftledger.operators.dedup import filter_new_rows
from shiftledger.plans.history import append_if_absent
from shiftledger.plans.load import load_exports
from shiftledger.schemas import CLOCK_DAYS_SCHEMA, SEPARATOR
from shiftledger.session import materialize, new_workspace_path
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.landing import (
    filter_delivered_files,
    download_exports,
    classify_export_files,
    is_export,
    list_folder,
    number_files,
)
from shiftledger.sources.store import Store
from shiftledger.sources.workbooks import (
    validate_files,
    discover_extra_columns,
    extract_export_rows,
    get_extra_columns,
    explode_sheet_cells,
    read_sheet_chunks,
)

log = logging.getLogger(__name__)

_VALIDATION_COLUMNS = (
    "file_id",
    "kind",
    "status",
    "missing_headers",
    "extra_headers",
    "data_rows",
)
_FILE_VERSION_COLUMNS = ("file_id", "kind", "size_bytes", "modified_ns")


def read_folder(
    store: Store,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    first_only: bool = False,
    new_only: bool = False,
    required: bool = True,
) -> DataFrame:
    """Parse each of the feeds' workbooks in a folder once and record rejected files in the store.

    Raises if the folder is missing, or if ``required`` is set and a feed has no matching file. ``new_only`` skips
    files already marked as processed whose size and modification time are unchanged.
    """
    # Materialize the listing so every step sees the same snapshot while new files arrive.
    exports_df = materialize(
        classify_export_files(list_folder(store.spark, folder), feeds)
    )
    if required:
        found_kinds = {
            row.kind for row in exports_df.select("kind").distinct().collect()
        }
        for feed in feeds:
            if feed.kind not in found_kinds:
                raise FileNotFoundError(
                    f"No file in {folder} has {feed.keyword!r} in its name."
                )
    if new_only and store.read_files.exists():
        exports_df = filter_new_rows(
            exports_df, store.read_files.read(), _FILE_VERSION_COLUMNS
        )
    sheets_df = materialize(
        read_sheet_chunks(number_files(exports_df, first_only), folder)
    )
    record_rejected_files(store, validate_files(sheets_df))
    return sheets_df


def mark_files_processed(store: Store, sheets_df: DataFrame) -> None:
    """Mark the files parsed by ``read_folder`` as processed. Call this only once they are no longer needed."""
    store.read_files.append(
        sheets_df.filter("is_first").select("file_name", *_FILE_VERSION_COLUMNS)
    )


def record_rejected_files(store: Store, validation_df: DataFrame) -> None:
    """Append files that failed validation, with the reasons, to the store's ``refused_files`` table."""
    rejected_df = validation_df.filter(F.col("status") != "ok").select(
        *_VALIDATION_COLUMNS, "file_name"
    )
    log.info(
        "Refused %d files that were not listed yet",
        append_if_absent(store.refused_files, rejected_df),
    )


def extract_rows_with_extra_columns(
    store: Store, feed: Feed, sheets_df: DataFrame
) -> DataFrame:
    """Return the feed's raw rows, adding a string column for each extra header in its workbooks."""
    history = store.history(feed)
    partition_columns = ("load_no", history.layout.folder)
    return extract_export_rows(
        feed,
        sheets_df,
        discover_extra_columns(
            feed, sheets_df, history.read().schema, partition_columns
        ),
    )


def select_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered audit and clock export files, numbered in load order."""
    files_df = filter_delivered_files(Dataset(spark, data_dir).landing_files)
    metadata_df = files_df.select(
        "file_id",
        "file_name",
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    is_first = (F.col("file_no") == 1).alias("is_first")
    return number_files(classify_export_files(metadata_df)).select(
        "file_id", "kind", "file_name", "file_no", is_first, "size_bytes"
    )


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null cells from the delivered exports, regardless of workbook schema."""
    files_df = filter_delivered_files(Dataset(spark, data_dir).landing_files)
    return explode_sheet_cells(
        read_sheet_chunks(files_df.filter(is_export()).select("file_id", "file_bytes"))
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each export is a readable workbook with the expected headers before loading any data."""
    dataset = Dataset(spark, data_dir)
    exports_df = classify_export_files(
        filter_delivered_files(dataset.landing_files).select(
            "file_id", "file_name", "file_bytes"
        )
    )
    validation_df = materialize(validate_files(read_sheet_chunks(exports_df)))
    record_rejected_files(dataset.new_store(), validation_df)
    return validation_df.select(*_VALIDATION_COLUMNS)


def read_audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid audit workbooks from a folder into one DataFrame of strings with an arrival sequence."""
    dataset = Dataset(spark, data_dir)
    return extract_export_rows(
        AUDITS, _download_and_read_sheets(dataset, dataset.new_store(), AUDITS)
    )


def read_clock_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid clock workbooks from a folder into one DataFrame of strings with an arrival sequence."""
    dataset = Dataset(spark, data_dir)
    return extract_export_rows(
        CLOCKINGS, _download_and_read_sheets(dataset, dataset.new_store(), CLOCKINGS)
    )


def ingest_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clock workbooks, including any newly added columns, and return the appended rows.

    ``extras`` holds each row's extra column values as ``header=value`` lines.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(CLOCKINGS)
    raw_df = extract_rows_with_extra_columns(
        store, CLOCKINGS, _download_and_read_sheets(dataset, store, CLOCKINGS)
    )
    (load_report,) = load_exports(store, {CLOCKINGS: raw_df})

    history_df = store.history(CLOCKINGS).read()
    extra_exprs = [
        F.concat(F.lit(f"{header}="), quoted(name))
        for header, name in sorted(get_extra_columns(history_df.schema).items())
    ]
    appended_df = history_df.filter(F.col("seq") >= load_report.first_new_seq)
    return appended_df.select(
        *CLOCK_DAYS_SCHEMA.names, F.concat_ws(SEPARATOR, *extra_exprs).alias("extras")
    )


def _download_and_read_sheets(dataset: Dataset, store: Store, feed: Feed) -> DataFrame:
    folder = download_exports(
        dataset.landing_files, new_workspace_path(dataset.spark, "landing"), [feed]
    )
    return read_folder(store, folder, [feed], required=False)
