"""History table maintenance: deduplication, date partitioning and archiving of closed fiscal years."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, FEEDS, Feed
from shiftledger.functions.dates import current_fiscal_start, fiscal_year
from shiftledger.operators import Transform
from shiftledger.operators.cleaning import clean_export, since
from shiftledger.operators.dedup import (
    deduplicate_mostly_unique,
    fingerprint_rows,
    keep_latest,
    filter_new_rows,
)
from shiftledger.operators.ordering import number_rows
from shiftledger.schemas import FISCAL_WEEK_COLUMNS
from shiftledger.session import run_concurrently
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.store import Store
from shiftledger.sources.table import History, PartitionSpec, Table

log = logging.getLogger(__name__)

OPEN_YEAR_START = date(2025, 4, 6)


class MixedCalendarError(ValueError):
    """Raised when a load would mix two fiscal calendars in the audit history. The table is left unchanged."""


@dataclass(frozen=True)
class HistoryMetadata:
    """Metadata shared between the jobs that write a history table, so they can avoid scanning it.

    Attributes:
        distinct: Whether the table is known to have no duplicate rows.
        next_seq: The next ``seq``, above any ever stored. None until a job computes it.
        archived_before: The ISO date before which rows have been archived and must not be reloaded.
        stream_start: The ``seq`` at which the active stream's rows begin.
        stream_shift: The offset added to that stream's ``seq`` values to map them to the table's sequence.
        fiscal_year_start: The month and day on which the stored fiscal years begin, once known.
    """

    distinct: bool = False
    next_seq: int | None = None
    archived_before: str = date.min.isoformat()
    stream_start: int | None = None
    stream_shift: int = 0
    fiscal_year_start: list[int] | None = None

    @classmethod
    def of(cls, table: Table) -> HistoryMetadata:
        """Return the metadata from the table's last write, or the defaults."""
        return cls(**table.notes.get("history", {}))

    @classmethod
    def completed(cls, history: History) -> HistoryMetadata:
        """Return the metadata needed to append rows. An externally written table is scanned once for ``next_seq``."""
        metadata = cls.of(history).in_current_calendar(history)
        if metadata.next_seq is not None:
            return metadata
        if not history.exists() or (history.loads() and not history.count()):
            return replace(metadata, distinct=True, next_seq=0)
        return replace(
            metadata, next_seq=history.read().agg(F.max("seq") + 1).first()[0] or 0
        )

    def in_current_calendar(self, table: Table) -> HistoryMetadata:
        """Return the metadata with this run's fiscal calendar, raising on a mismatch. Applies only to audit history."""
        if table.name != AUDITS.table:
            return self
        fiscal_start = list(current_fiscal_start())
        if self.fiscal_year_start not in (None, fiscal_start):
            stored, requested = (
                "{:02}-{:02}".format(*month_day)
                for month_day in (self.fiscal_year_start, fiscal_start)
            )
            raise MixedCalendarError(
                f"The store's fiscal years start on {stored}, not {requested}. Restate it first."
            )
        return replace(self, fiscal_year_start=fiscal_start)

    def changed(self, **changes) -> dict:
        """Return the metadata with ``changes`` applied, as a dict to write with the table."""
        return {"history": asdict(replace(self, **changes))}

    def cutoff(self, requested: date) -> date:
        """Return the earliest work date a load may add: the later of ``requested`` and the archive cutoff."""
        return max(requested, date.fromisoformat(self.archived_before))


@dataclass(frozen=True)
class DedupReport:
    """Row counts from deduplicating a table."""

    table_name: str
    rows_before: int
    rows_after: int
    rows_removed: int
    dropped_row_num: bool


def dedup_table(
    table: Table, derive: Transform | None = None, *, gather: bool = True
) -> DedupReport:
    """Deduplicate a table of any schema in place, dropping any leftover ``row_num`` column.

    For a history table this also compacts small files, unless ``gather`` is False.
    """
    df, rows_before = table.read(), table.count()
    deduped = deduplicate_mostly_unique(df.drop("row_num"))
    metadata = (
        HistoryMetadata.of(table).in_current_calendar(table)
        if derive
        else HistoryMetadata.of(table)
    )
    table.tidy(
        derive(deduped) if derive else deduped,
        metadata.changed(distinct=True),
        gather=gather,
    )
    rows_after = table.count()
    report = DedupReport(
        table.name,
        rows_before,
        rows_after,
        rows_before - rows_after,
        "row_num" in df.columns,
    )
    log.info("%s", report)
    return report


def ensure_deduplicated_history(store: Store, feed: Feed) -> History:
    """Return the feed's history table, deduplicating it first unless it is already marked distinct."""
    history = store.history(feed)
    if not HistoryMetadata.of(history).distinct:
        dedup_table(history, feed.derive, gather=False)
    return history


def append_and_dedup(
    history: History, feed: Feed, rows: DataFrame, first_new_seq: int, metadata: Mapping
) -> int:
    """Append cleaned ``rows`` to a history table that may contain duplicates, and return the number of new rows.

    Existing and incoming rows are deduplicated together, so the table is written only once.
    """
    combined = rows.unionByName(
        select_source_columns(history), allowMissingColumns=True
    )
    return history.rewrite_and_append(
        feed.derive(deduplicate_mostly_unique(combined)),
        F.col("seq") >= first_new_seq,
        metadata,
    )


def select_source_columns(history: History) -> DataFrame:
    """Read the history table without the derived fiscal week columns or any leftover ``row_num``."""
    return history.read().drop("row_num", *FISCAL_WEEK_COLUMNS)


def append_if_absent(
    table: History, rows: DataFrame, key_cols: Sequence[str] | None = None
) -> int:
    """Append only the rows not already in an auxiliary table, so that reruns are idempotent."""
    if table.exists():
        existing = table.read()
        rows = filter_new_rows(
            rows,
            existing,
            [name for name in key_cols or rows.columns if name in existing.columns],
        )
    return table.append(rows)


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Return a column's distinct non-null dates, sorted. Safe to collect, as dates have low cardinality."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def archive_before(store: Store, feed: Feed, cutoff: date) -> int:
    """Move rows with a null date or a date before ``cutoff`` to the archive, and return the number moved.

    The archive is written first. If the job fails before the rows are deleted from the history table, the next run
    only completes the deletion. Later loads skip the archived dates, even if exports resend them.
    """
    history = store.history(feed)
    day = F.col(feed.day)
    rows = history.read()
    metadata = HistoryMetadata.completed(history)
    to_archive = rows.filter(day.isNull() | (day < F.lit(cutoff)))
    if to_archive.isEmpty():
        return 0
    archived_count = append_if_absent(
        store.archive(feed),
        to_archive.withColumn("financial_year", fiscal_year(feed.day)),
    )
    history.replace(
        since(rows, feed.day, cutoff),
        metadata.changed(archived_before=metadata.cutoff(cutoff).isoformat()),
    )
    log.info("Archived %d rows of %s", archived_count, history.name)
    return archived_count


def dedup_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates and ``row_num`` from copies of both history tables, and return the row counts."""
    store = _copy_histories_to_store(Dataset(spark, data_dir))

    def dedup(feed: Feed) -> dict:
        return asdict(dedup_table(store.history(feed))) | {
            "table_name": f"{feed.kind}_history"
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(run_concurrently(spark, dedup, FEEDS))
    )


def archive_closed_years(
    spark: SparkSession, data_dir: str, cutoff: date = OPEN_YEAR_START
) -> DataFrame:
    """Archive closed fiscal years, and summarize live and archived rows per history table and fiscal year."""
    store = _copy_histories_to_store(Dataset(spark, data_dir))
    run_concurrently(spark, lambda feed: archive_before(store, feed, cutoff), FEEDS)

    def read_days_with_destination(feed: Feed) -> DataFrame:
        day = F.col(feed.day).alias("day")
        live = (
            store.history(feed).read().select(day, F.lit("live").alias("destination"))
        )
        archived = (
            store.archive(feed)
            .read()
            .select(day, F.lit("archive").alias("destination"))
        )
        return live.union(archived).withColumn(
            "table_name", F.lit(f"{feed.kind}_history")
        )

    audits, clockings = map(read_days_with_destination, FEEDS)
    return (
        audits.union(clockings)
        .groupBy(
            "table_name", fiscal_year("day").alias("financial_year"), "destination"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _copy_histories_to_store(data: Dataset) -> Store:
    """Copy both history tables to their paths in a new store as plain Parquet, as an external tool might write them."""
    store = data.new_store()
    run_concurrently(
        data.spark,
        lambda feed: data.history(feed).write.parquet(store.path(feed.table)),
        FEEDS,
    )
    return store


def scan_batch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored audits whose action date occurs in the new export, reading only the matching partitions."""
    data = Dataset(spark, data_dir)
    by_action_day = data.new_store().table(
        "audits_by_action_day", layout=PartitionSpec("action_time")
    )
    by_action_day.replace(data.history(AUDITS))
    return by_action_day.read(
        collect_distinct_days(clean_export(AUDITS, data.export(AUDITS)), "action_time")
    )


def keep_latest_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each audit action, with the number of older records it supersedes."""
    return keep_latest(Dataset(spark, data_dir).history(AUDITS))


def dedup_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct audit row as JSON, with its first ``seq`` and occurrence count."""
    return fingerprint_rows(Dataset(spark, data_dir).history(AUDITS))


def audits_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two row numbers to every audit: in arrival order from 0, and by descending action time from 1."""
    audits = Dataset(spark, data_dir).audits.select("seq", "action_time")
    with_scan_position = number_rows(audits, ["seq"], "scan_position", start=0)
    return number_rows(
        with_scan_position, [F.desc_nulls_last("action_time"), "seq"], "sort_position"
    )
