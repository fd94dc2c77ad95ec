"""Clean and profile exports before loading, and quarantine their invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import AUDITS, CLOCKINGS, FEEDS, Feed
from shiftledger.functions.dates import (
    fiscal_week,
    fiscal_year,
    iso_date,
    parse_short_date,
    week_one_start,
)
from shiftledger.functions.text import MOJIBAKE
from shiftledger.operators.cleaning import find_invalid_rows
from shiftledger.operators.dedup import distinct_rows
from shiftledger.plans.load import (
    inspect_batch,
    malformed_date_error,
    quarantine_malformed,
)
from shiftledger.schemas import AUDIT_HISTORY_SCHEMA, CLOCK_HISTORY_SCHEMA
from shiftledger.session import run_concurrently
from shiftledger.sources.dataset import Dataset


def clean_audit_export(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the audit export as typed, deduplicated rows with subject name, staff id and fiscal week.

    Rows with a malformed date are quarantined or, with ``strict``, raise an error.
    """
    cleaned = _clean_and_quarantine(Dataset(spark, data_dir), AUDITS, strict)
    return AUDITS.derive(distinct_rows(cleaned)).select(*AUDIT_HISTORY_SCHEMA.names)


def clean_clock_export(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the clock export as typed rows with normalized punches and numeric staff ids. Duplicates are kept.

    Rows with a malformed date are quarantined or, with ``strict``, raise an error.
    """
    return _clean_and_quarantine(Dataset(spark, data_dir), CLOCKINGS, strict).select(
        *CLOCK_HISTORY_SCHEMA.names
    )


def _clean_and_quarantine(data: Dataset, feed: Feed, strict: bool) -> DataFrame:
    batch = inspect_batch(feed, data.export(feed))
    if strict and batch.rows_malformed:
        raise malformed_date_error(batch)
    quarantine_malformed(data.new_store(), batch)
    return batch.cleaned


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every export row that is dropped or loses a value during cleaning, and return the reasons."""
    data = Dataset(spark, data_dir)
    store = data.new_store()

    def quarantine(feed: Feed) -> DataFrame:
        table = store.quarantine(feed)
        table.append(find_invalid_rows(feed, data.export(feed)))
        kind = F.lit(feed.kind).alias("kind")
        return table.read().select(
            kind, "seq", "reason", "export_id", "dropped", "raw_value"
        )

    audits, clockings = run_concurrently(spark, quarantine, FEEDS)
    return audits.union(clockings)


def profile_columns(feed: Feed, raw: DataFrame) -> DataFrame:
    """Compute null, blank, distinct and mojibake counts and the maximum length per export and text column."""
    unpivoted = raw.unpivot(
        "export_id", list(feed.headers.values()), "column_name", "value"
    )
    value = F.col("value")

    def count_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        unpivoted.groupBy("export_id", "column_name", "value")
        .count()
        .groupBy(F.lit(feed.kind).alias("kind"), "export_id", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(F.trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
            count_where(value.contains(MOJIBAKE)).alias("damaged_count"),
        )
    )


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every export to detect schema drift or encoding errors."""
    data = Dataset(spark, data_dir)
    audits, clockings = (profile_columns(feed, data.export(feed)) for feed in FEEDS)
    return audits.union(clockings)


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct work date in the audit history or export, with its fiscal year and week."""
    data = Dataset(spark, data_dir)
    export_days = (
        data.export(AUDITS)
        .select("item_date")
        .distinct()
        .select(parse_short_date("item_date"))
    )
    days = data.audits.select("item_date").union(export_days).distinct().dropna()
    day = F.col("item_date")
    return days.select(
        day.alias("work_date"),
        iso_date(day).alias("iso_date"),
        fiscal_year(day).alias("financial_year"),
        week_one_start(day).alias("week_one_start"),
        fiscal_week(day).alias("week_number"),
    )
