"""Deduplicate tables of any schema. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import recency_sort_key
from shiftledger.functions.columns import quoted, row_fingerprint
from shiftledger.operators.joins import (
    HASHED_TYPES,
    join_null_safe,
    hash_keys,
    build_key_filter,
)
from shiftledger.operators.shuffles import with_packed_text
from shiftledger.session import materialize


def value_columns(rows: DataFrame) -> list[str]:
    """Return all column names except ``seq``, the arrival order."""
    return [name for name in rows.columns if name != "seq"]


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``seq``, keeping the lowest ``seq``.

    Duplicates are combined map-side, so a row repeated a billion times costs one shuffle record per task.
    """
    keys = [quoted(name) for name in value_columns(rows)]
    min_seq = F.min("seq" if "seq" in rows.columns else F.lit(0)).alias("seq")
    return (
        rows.groupBy(*keys or [F.lit(True)])
        .agg(min_seq)
        .select(*map(quoted, rows.columns))
    )


def deduplicate_mostly_unique(rows: DataFrame) -> DataFrame:
    """Deduplicate a mostly unique table like ``distinct_rows``, without shuffling rows known to be unique.

    Only hashes are shuffled, followed by the candidate duplicates, which are compared by value. This reads ``rows``
    three times, so it must be deterministic.
    """
    hash_columns = [
        name for name, dtype in rows.dtypes if name != "seq" and dtype in HASHED_TYPES
    ]
    if not hash_columns:
        return distinct_rows(rows)
    duplicate_hashes_df = materialize(
        rows.groupBy(hash_keys(rows, hash_columns).alias("code"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    key_filter = build_key_filter(duplicate_hashes_df, duplicate_hashes_df.count())
    return key_filter.drop(rows, hash_columns).union(
        with_packed_text(key_filter.keep(rows, hash_columns), distinct_rows)
    )


def fingerprint_rows(rows: DataFrame) -> DataFrame:
    """Return the lowest ``seq``, JSON ``fingerprint`` and number of ``copies`` for each distinct row.

    The JSON is serialized after grouping, so the shuffle carries the compact values rather than the text.
    """
    columns = value_columns(rows)
    totals = F.struct(F.min("seq").alias("seq"), F.count("*").alias("copies")).alias(
        "_totals"
    )
    return (
        rows.groupBy(*map(quoted, columns))
        .agg(totals)
        .select(
            "_totals.seq",
            row_fingerprint(columns).alias("fingerprint"),
            "_totals.copies",
        )
    )


def keep_latest(rows: DataFrame, date_col: str = "action_time") -> DataFrame:
    """Deduplicate on all columns except ``seq`` and ``date_col``, keeping the latest date, then the lowest ``seq``.

    ``superseded`` counts the rows that each retained row replaces.
    """
    keys = [quoted(name) for name in value_columns(rows) if name != date_col]
    latest_df = rows.groupBy(*keys or [F.lit(True)]).agg(
        F.min_by("seq", recency_sort_key(F.col(date_col), F.col("seq"))).alias("seq"),
        F.max(date_col).alias(date_col),
        (F.count("*") - 1).alias("superseded"),
    )
    return latest_df.select(*map(quoted, rows.columns), "superseded")


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str] | None = None
) -> DataFrame:
    """Anti-join ``batch_df`` with ``stored_df`` on ``join_keys``, by default all shared columns except ``seq``.

    Duplicates within the batch are kept.
    """
    join_keys = join_keys or [
        name for name in value_columns(batch_df) if name in stored_df.columns
    ]
    return join_null_safe(
        batch_df,
        stored_df.select(*map(quoted, join_keys)).distinct(),
        join_keys,
        "left_anti",
    )


def get_distinct_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, *, overtaking: bool = False
) -> DataFrame:
    """Return the distinct batch rows missing from ``stored_df``, each with its lowest ``seq``.

    With ``overtaking``, rows stored only under a higher ``seq`` are also returned. Deduplication and comparison
    share one aggregation over both inputs, which needs a single shuffle and avoids join skew on hot keys.
    """
    keys = [quoted(name) for name in value_columns(batch_df)]
    union_df = batch_df.unionByName(
        stored_df.select(*keys, F.col("seq").alias("_stored")), allowMissingColumns=True
    )
    should_keep = F.col("_stored").isNull()
    if overtaking:
        should_keep |= F.col("seq") < F.col("_stored")

    def deduplicate_and_filter(rows: DataFrame) -> DataFrame:
        group_keys = map(quoted, rows.drop("seq", "_stored").columns)
        return (
            rows.groupBy(*group_keys)
            .agg(F.min("seq").alias("seq"), F.min("_stored").alias("_stored"))
            .filter(should_keep)
        )

    return with_packed_text(
        union_df, deduplicate_and_filter, ["seq", "_stored"]
    ).select(*map(quoted, batch_df.columns))
