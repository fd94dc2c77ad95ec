"""Backfill exports that the daily job missed, and measure the delivery lag of late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, CLOCKINGS, FEEDS, Feed
from shiftledger.operators.cleaning import clean_export
from shiftledger.operators.dedup import filter_new_rows, value_columns
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.ordering import number_rows
from shiftledger.plans.daily import RunOptions, run_on_exports
from shiftledger.plans.load import (
    inspect_batch,
    get_effective_cutoff,
    read_stored_staff_days,
)
from shiftledger.plans.workbooks import record_rejected_files
from shiftledger.schemas import STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.landing import EXPORT_FOLDER
from shiftledger.sources.store import Store
from shiftledger.sources.workbooks import (
    validate_files,
    extract_export_rows,
    read_sheet_chunks,
)
from shiftledger.sources.xlsx import MAX_ROWS


@dataclass(frozen=True)
class Search:
    """Folders and per-feed file name keywords used to find exports in a file store."""

    folders: Sequence[str]
    keywords: Mapping[Feed, Sequence[str]]

    def kinds(self) -> Column:
        """Return the export kinds a file matches; empty if it is trashed or outside the search folders."""
        in_scope = F.col("folder_name").isin(list(self.folders)) & ~F.col("trashed")
        kinds = [
            F.when(
                in_scope
                & reduce(or_, map(F.col("file_name").contains, keywords), F.lit(False)),
                feed.kind,
            )
            for feed, keywords in self.keywords.items()
        ]
        return F.array_compact(F.array(*kinds))

    def exports(self, file_store: DataFrame) -> DataFrame:
        """Return one row per matching file and ``kind``."""
        return file_store.withColumn("kind", F.explode(self.kinds()))


DAILY_SEARCH = Search([EXPORT_FOLDER], {feed: [feed.keyword] for feed in FEEDS})
WIDE_SEARCH = Search(
    [EXPORT_FOLDER, "archive", "Exports old"],
    {AUDITS: ["_audit_", "_AUDIT_"], CLOCKINGS: ["_clock_", "_CLOCK_"]},
)


def backfill(
    store: Store,
    file_store: DataFrame,
    lookup: DataFrame,
    search: Search = WIDE_SEARCH,
    options: RunOptions = RunOptions(incremental=True),
) -> DataFrame:
    """Run the daily job on the workbooks matching ``search`` and return row counts per file and kind.

    Files missed by the daily search (``overlooked``) load last, so an appended row is attributed to them only if no
    other file contains it. ``rows_kept`` includes duplicates; ``rows_appended`` does not. Both are 0 for rejected files.
    """
    matched = search.exports(file_store).withColumn(
        "overlooked", ~F.array_contains(DAILY_SEARCH.kinds(), F.col("kind"))
    )
    sheets = _read_numbered_sheets(matched, "overlooked")
    files = validate_files(sheets)
    record_rejected_files(store, files)

    exports = {feed: extract_export_rows(feed, sheets) for feed in FEEDS}
    run_on_exports(store, exports, lookup, options)

    def count_feed_rows(feed: Feed) -> DataFrame:
        history = store.history(feed)
        cleaned = clean_export(
            feed, exports[feed], get_effective_cutoff(store, feed, options.cutoff)
        )
        return _count_rows_per_file(
            cleaned, history.since(history.last_load - 1)
        ).withColumn("kind", F.lit(feed.kind))

    file_counts = files.join(
        reduce(DataFrame.union, map(count_feed_rows, FEEDS)),
        ["kind", "file_no"],
        "left",
    )
    count_cols = ["rows_kept", "rows_appended"]
    return materialize(
        file_counts.select(
            "file_id", "kind", "overlooked", "status", *count_cols
        ).fillna(0, count_cols)
    )


def _count_rows_per_file(cleaned: DataFrame, appended: DataFrame) -> DataFrame:
    """Count cleaned and appended rows per file, attributing each appended row to the first file containing it."""
    value_cols = value_columns(cleaned)
    file_no = F.expr(f"seq div {MAX_ROWS}").alias("file_no")
    combined = cleaned.unionByName(
        appended.select(*value_cols), allowMissingColumns=True
    )
    earliest = combined.groupBy(*value_cols).agg(
        F.min("seq").alias("seq"), F.bool_or(F.isnull("seq")).alias("is_new")
    )
    appended_counts = (
        earliest.filter("is_new")
        .groupBy(file_no)
        .agg(F.count("*").alias("rows_appended"))
    )
    return (
        cleaned.groupBy(file_no)
        .agg(F.count("*").alias("rows_kept"))
        .join(appended_counts, "file_no", "left")
    )


def compute_delivery_lags(file_store: DataFrame, clockings: DataFrame) -> DataFrame:
    """Compute delivery lag in days per organisation group and upload day, for staff days not in ``clockings``.

    Each staff day is counted once, from its earliest upload, so redelivery does not affect the result. The median is
    exact and needs only one counter per distinct lag, regardless of group size.
    """
    matched = Search(DAILY_SEARCH.folders, {CLOCKINGS: [CLOCKINGS.keyword]}).exports(
        file_store
    )
    batch = inspect_batch(
        CLOCKINGS,
        extract_export_rows(
            CLOCKINGS, _read_numbered_sheets(matched), carried=["uploaded_at"]
        ),
    )
    rows = clean_export(CLOCKINGS, batch.raw, keep=["file_id"]).dropna(
        subset="staff_no"
    )
    delivery = F.struct("uploaded_at", "seq", "file_id", "organisation_group")
    earliest = (
        rows.groupBy(*STAFF_DAY_KEYS)
        .agg(F.min(delivery).alias("first"))
        .select(*STAFF_DAY_KEYS, "first.*")
    )
    return (
        filter_new_rows(
            earliest, read_stored_staff_days(clockings, batch), STAFF_DAY_KEYS
        )
        .withColumn("upload_day", F.col("uploaded_at").cast("date"))
        .withColumn("lag", F.datediff("upload_day", "work_date").cast("bigint"))
        .groupBy("organisation_group", "upload_day")
        .agg(
            F.count("*").alias("staff_days"),
            F.count_distinct("file_id").alias("file_count"),
            F.expr("percentile_disc(0.5) within group (order by lag)")
            .cast("bigint")
            .alias("median_days"),
            F.max("lag").alias("max_days"),
        )
    )


def _read_numbered_sheets(exports: DataFrame, *sort_cols: str) -> DataFrame:
    """Parse the files once and assign ``file_no`` per kind by ``sort_cols``, then name. Only metadata is sorted."""
    sort_cols = [*sort_cols, "file_name", "file_id"]
    file_numbers = number_rows(
        exports.select("kind", *sort_cols), sort_cols, "file_no", within=["kind"]
    ).drop("file_name")
    sheets = read_sheet_chunks(
        exports.select("file_id", "kind", "file_name", "uploaded_at", "file_bytes")
    )
    return materialize(
        sheets.join(broadcast_if_small(materialize(file_numbers)), ["file_id", "kind"])
    )


def backfill_stray_exports(
    spark: SparkSession, data_dir: str, search: Search = WIDE_SEARCH
) -> DataFrame:
    """Backfill copies of the history tables using additional folders and keywords, and return per-file counts."""
    data = Dataset(spark, data_dir)
    store = data.new_store(*FEEDS, period="month")
    return backfill(store, data.landing_files, data.manager_paths, search, RunOptions())


def workbook_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days new clockings take to reach the landing folder, to identify groups that deliver late."""
    data = Dataset(spark, data_dir)
    return compute_delivery_lags(data.landing_files, data.clockings)
