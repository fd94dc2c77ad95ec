"""Load exports into the history tables. Rows are deduplicated, so loads are idempotent.

A load reads and writes only the work days present in its batch. The one exception is the first load into
an externally created history table, which also removes any existing duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, CLOCKINGS, Feed
from shiftledger.functions.dates import parse_short_date
from shiftledger.operators.cleaning import clean_export, is_malformed, malformed_rows
from shiftledger.operators.dedup import (
    distinct_rows,
    get_distinct_new_rows,
    filter_new_rows,
    value_columns,
)
from shiftledger.operators.joins import join_null_safe, hash_keys, build_key_filter
from shiftledger.operators.ordering import number_rows
from shiftledger.plans.history import (
    HistoryMetadata,
    append_and_dedup,
    append_if_absent,
    select_source_columns,
)
from shiftledger.schemas import CLOCK_HISTORY_SCHEMA, CUTOFF, STAFF_DAY_KEYS
from shiftledger.session import run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import History, build_day_filter

log = logging.getLogger(__name__)

# Batches with a wider ``seq`` range are renumbered to avoid exhausting the 64-bit sequence space.
WIDEST_SEQ_SPAN = 2**48
# At this many rows per core, each task has enough data to write its own files.
LARGE_BATCH_ROWS_PER_CORE = 20_000


class MalformedDateError(ValueError):
    """Raised when a strict load finds a malformed work date, before anything is written."""


@dataclass(frozen=True)
class Batch:
    """Raw rows of one feed, with ``seq`` and work date statistics collected in a single pass."""

    feed: Feed
    raw: DataFrame
    cutoff: date
    rows_read: int
    rows_malformed: int
    rows_kept: int
    first_seq: int
    last_seq: int
    days: list[date]

    @property
    def cleaned(self) -> DataFrame:
        """The typed rows dated on or after the cutoff, including duplicates."""
        return clean_export(self.feed, self.raw, self.cutoff)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one load. The rows it appended have ``seq >= first_new_seq``."""

    table_name: str
    rows_read: int
    rows_quarantined: int
    rows_kept: int
    rows_appended: int
    repeats_removed: int
    first_new_seq: int


def inspect_batch(feed: Feed, raw_df: DataFrame, cutoff: date = CUTOFF) -> Batch:
    """Collect a batch's row counts and work days. Each distinct date string is parsed once, not once per row."""
    work_date = parse_short_date(feed.day)
    meets_cutoff = work_date >= F.lit(cutoff)
    date_stats_df = raw_df.groupBy(feed.day).agg(
        F.count("*").alias("rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    *stats, days = date_stats_df.agg(
        F.sum("rows"),
        F.sum(F.when(is_malformed(feed.day), F.col("rows"))),
        F.sum(F.when(meets_cutoff, F.col("rows"))),
        F.min("first_seq"),
        F.max("last_seq"),
        # Safe to collect: two-digit years limit the set to one century of dates.
        F.collect_set(F.when(meets_cutoff, work_date)),
    ).first()
    return Batch(feed, raw_df, cutoff, *(stat or 0 for stat in stats), sorted(days))


def quarantine_malformed(
    store: Store, batch: Batch, *, stable_seq: bool = False
) -> None:
    """Append the batch's rows with malformed dates to the feed's quarantine table.

    A workbook row's ``seq`` depends on which other files have landed, so by default it is ignored when
    deduplicating against rows quarantined by earlier runs.
    """
    if batch.rows_malformed:
        malformed_df = malformed_rows(batch.feed, batch.raw)
        append_if_absent(
            store.quarantine(batch.feed),
            malformed_df,
            None if stable_seq else value_columns(malformed_df),
        )


def get_effective_cutoff(store: Store, feed: Feed, cutoff: date = CUTOFF) -> date:
    """Return the later of ``cutoff`` and the date up to which the feed's history has been archived."""
    return HistoryMetadata.of(store.history(feed)).cutoff(cutoff)


def read_match_candidates(
    history: History, batch: Batch, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match the batch's cleaned ``rows`` on ``columns``.

    A few late-arriving rows can make a small batch span most days. Filtering by the batch's key hashes
    during the scan limits the shuffle to about twice the batch size instead of the whole history.
    """
    stored_df = history.read(batch.days)
    if batch.rows_kept >= history.count():
        return stored_df
    return build_key_filter(
        rows.select(hash_keys(rows, columns)), batch.rows_kept
    ).keep(stored_df, columns)


def read_stored_staff_days(clockings: DataFrame, batch: Batch) -> DataFrame:
    """Return a superset of the stored clock rows for the batch's staff days, pruning other days from the scan."""
    incoming_df = batch.cleaned
    key_filter = build_key_filter(
        incoming_df.select(hash_keys(incoming_df, STAFF_DAY_KEYS)), batch.rows_kept
    )
    return key_filter.keep(
        clockings.filter(build_day_filter(CLOCKINGS.day, batch.days)), STAFF_DAY_KEYS
    )


def find_new_rows(
    history: History, batch: Batch, rows: DataFrame, *, overtaking: bool = False
) -> DataFrame:
    """Return the batch's cleaned ``rows`` not yet in the history, deduplicated by keeping the lowest ``seq``."""
    dedup_columns = get_dedup_columns(batch.feed, rows)
    stored_df = read_match_candidates(history, batch, rows, dedup_columns)
    if dedup_columns == value_columns(rows):
        return get_distinct_new_rows(rows, stored_df, overtaking=overtaking)
    return filter_new_rows(distinct_rows(rows), stored_df, dedup_columns)


def append_new_rows(
    history: History,
    batch: Batch,
    rows: DataFrame,
    metadata: Mapping,
    *,
    overtaking: bool = False,
) -> int:
    """Deduplicate the batch's cleaned ``rows``, append those not yet in the history, and return their count."""
    new_df = find_new_rows(history, batch, rows, overtaking=overtaking)
    is_small = (
        batch.rows_kept
        < LARGE_BATCH_ROWS_PER_CORE * history.spark.sparkContext.defaultParallelism
    )
    return history.append(batch.feed.derive(new_df), metadata, gather=is_small)


def dedup_history_and_append(
    history: History,
    batch: Batch,
    rows: DataFrame,
    first_new_seq: int,
    metadata: Mapping,
) -> int:
    """Like ``append_new_rows``, but also deduplicate a history that may still contain duplicates."""
    dedup_columns = get_dedup_columns(batch.feed, rows)
    if {*rows.columns, *select_source_columns(history).columns} != {
        "seq",
        *dedup_columns,
    }:
        rows = filter_new_rows(
            rows,
            read_match_candidates(history, batch, rows, dedup_columns),
            dedup_columns,
        )
    return append_and_dedup(history, batch.feed, rows, first_new_seq, metadata)


def get_dedup_columns(feed: Feed, rows: DataFrame) -> list[str]:
    """Return the columns used to check whether a row is already stored.

    Columns outside the declared schema are excluded; otherwise a new export column would reload every old row.
    """
    return [name for name in value_columns(rows) if name in feed.history_schema.names]


def load_batch(store: Store, batch: Batch) -> LoadReport:
    """Append the batch's new rows after all stored rows, preserving their order."""
    history = store.history(batch.feed)
    metadata = HistoryMetadata.completed(history)
    rows_before = history.count()

    start = metadata.next_seq
    span = batch.last_seq - batch.first_seq + 1
    if span <= WIDEST_SEQ_SPAN:
        sequenced_df = batch.cleaned.withColumn(
            "seq", F.col("seq") - batch.first_seq + start
        )
    else:
        sequenced_df = number_rows(batch.cleaned, ["seq"], "seq", start=start)
        span = batch.rows_kept

    new_metadata = metadata.changed(
        distinct=True, next_seq=start + span, stream_start=None
    )
    if metadata.distinct:
        appended = append_new_rows(history, batch, sequenced_df, new_metadata)
    else:
        appended = dedup_history_and_append(
            history, batch, sequenced_df, start, new_metadata
        )
    removed = rows_before + appended - history.count()
    report = LoadReport(
        history.name,
        batch.rows_read,
        batch.rows_malformed,
        batch.rows_kept,
        appended,
        removed,
        start,
    )
    log.info("%s", report)
    return report


def load_exports(
    store: Store,
    exports: Mapping[Feed, DataFrame],
    *,
    cutoff: date = CUTOFF,
    strict: bool = False,
) -> list[LoadReport]:
    """Clean raw exports and append new rows to their histories. A missing history is treated as empty.

    Rows with a malformed work date are quarantined. With ``strict`` they fail the load instead, before
    any feed has written anything.
    """

    def inspect(feed: Feed) -> Batch:
        batch = inspect_batch(
            feed, exports[feed], get_effective_cutoff(store, feed, cutoff)
        )
        if strict and batch.rows_malformed:
            raise malformed_date_error(batch)
        return batch

    def load(batch: Batch) -> LoadReport:
        report, _ = run_concurrently(
            store.spark,
            lambda step: step(store, batch),
            [load_batch, quarantine_malformed],
        )
        return report

    return run_concurrently(
        store.spark, load, run_concurrently(store.spark, inspect, exports)
    )


def malformed_date_error(batch: Batch) -> MalformedDateError:
    """Build the error for a batch with malformed dates, including an example value."""
    example = malformed_rows(batch.feed, batch.raw).select(batch.feed.day).first()[0]
    return MalformedDateError(
        f"{batch.rows_malformed} {batch.feed.kind} rows have a malformed work date, such as {example!r}."
    )


def ingest_audits(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the audit export into a copy of the audit history and return the result with an ``is_new`` flag."""
    return _ingest(Dataset(spark, data_dir), AUDITS, strict)


def ingest_clockings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the clock export into a copy of the clock history and return the result with an ``is_new`` flag."""
    return _ingest(Dataset(spark, data_dir), CLOCKINGS, strict)


def _ingest(data: Dataset, feed: Feed, strict: bool) -> DataFrame:
    store = data.new_store(feed)
    (report,) = load_exports(store, {feed: data.export(feed)}, strict=strict)
    return (
        store.history(feed)
        .read()
        .withColumn("is_new", F.col("seq") >= report.first_new_seq)
        .drop("seq")
    )


def unseen_clockings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a clock load: return the new rows, with ``known_day`` set if their staff day is already stored."""
    data = Dataset(spark, data_dir)
    batch = inspect_batch(CLOCKINGS, data.export(CLOCKINGS))
    stored_df = read_stored_staff_days(data.clockings, batch)
    stored_keys_df = (
        stored_df.select(*STAFF_DAY_KEYS)
        .dropna()
        .distinct()
        .withColumn("known", F.lit(True))
    )
    flagged_df = join_null_safe(
        filter_new_rows(batch.cleaned, stored_df), stored_keys_df, STAFF_DAY_KEYS
    )
    return flagged_df.select(
        *CLOCK_HISTORY_SCHEMA.names, F.col("known").isNotNull().alias("known_day")
    )
