"""Convert raw export rows, in which every value is a string, into typed rows for the history tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shiftledger.feeds import Feed
from shiftledger.functions.columns import prevent_inlining, or_by_name, quoted
from shiftledger.functions.dates import parse_short_date, strip_date_prefix
from shiftledger.functions.text import has_text
from shiftledger.schemas import CUTOFF

# Columns that identify the source of a raw row. They are not loaded.
PROVENANCE_COLUMNS = ("export_id", "file_id")


def clean_export(
    feed: Feed, raw_df: DataFrame, cutoff: date = CUTOFF, *, keep: Collection[str] = ()
) -> DataFrame:
    """Return typed rows with a valid work date on or after ``cutoff``.

    Duplicates are kept. Columns unknown to the feed pass through, as do provenance columns listed in ``keep``.
    """
    drop_columns = [name for name in PROVENANCE_COLUMNS if name not in keep]
    parsed_df = raw_df.drop(*drop_columns).withColumn(
        feed.day, prevent_inlining(parse_short_date(feed.day))
    )
    return feed.typed(since(parsed_df, feed.day, cutoff))


def since(df: DataFrame, date_col: str, cutoff: date = CUTOFF) -> DataFrame:
    """Filter to rows dated on or after ``cutoff``. Rows with a null date are dropped."""
    return df.filter(F.col(date_col) >= F.lit(cutoff))


def date_rejection_reason(
    text: Column, parsed_date: Column, cutoff: date = CUTOFF
) -> Column:
    """Return the rejection reason for a work date ``text`` parsed as ``parsed_date``, or null if the row is kept."""
    return (
        F.when(
            parsed_date.isNotNull(),
            F.when(parsed_date < F.lit(cutoff), "before_cutoff"),
        )
        .when(has_text(strip_date_prefix(text)), "malformed_date")
        .otherwise("missing_date")
    )


@or_by_name
def is_malformed(text: Column) -> Column:
    """Check whether a work date contains a digit (unlike a footer or blank) but cannot be parsed."""
    return parse_short_date(text).isNull() & has_text(strip_date_prefix(text))


def malformed_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with a malformed work date, adding a ``reason`` column."""
    return raw_df.filter(is_malformed(feed.day)).withColumn(
        "reason", F.lit("malformed_date")
    )


def find_invalid_rows(
    feed: Feed, raw_df: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each raw row once per validation error, with its ``reason``, ``raw_value`` and ``dropped`` flag.

    An invalid work date drops the row and suppresses its other errors. A kept row may still have values set to null.
    """

    def build_error(reason: Column, col_name: str, dropped: bool) -> Column:
        return F.struct(
            reason.alias("reason"),
            F.lit(dropped).alias("dropped"),
            F.col(col_name).alias("raw_value"),
        )

    work_date = F.col("_day")
    value_errors = [
        build_error(
            F.when((work_date >= F.lit(cutoff)) & parse(col_name).isNull(), reason),
            col_name,
            False,
        )
        for reason, col_name, parse in feed.fragile_cells
    ]
    errors = F.array(
        build_error(
            date_rejection_reason(F.col(feed.day), work_date, cutoff), feed.day, True
        ),
        *value_errors,
    )
    parsed_df = raw_df.withColumn("_day", prevent_inlining(parse_short_date(feed.day)))
    return parsed_df.select(*map(quoted, raw_df.columns), F.inline(errors)).dropna(
        subset="reason"
    )


def normalize_headers(df: DataFrame, replacement: str) -> DataFrame:
    """Replace spaces in column names with ``replacement``. Raise ``ValueError`` if the resulting names collide."""
    names = [name.replace(" ", replacement) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several headers normalize to: {', '.join(duplicates)}")
    return df.toDF(*names)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN, which numeric readers produce for empty cells, with null."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {
            name: F.when(~F.isnan(quoted(name)), F.col(quoted(name)))
            for name in float_columns
        }
    )


def as_export_rows(feed: Feed, sheet_df: DataFrame) -> DataFrame:
    """Convert a table loaded by another reader, with the workbook's original headers, into raw export rows.

    ``sheet_df`` must include the arrival order as ``seq``. All other columns are cast to string.
    """
    normalized_df = normalize_headers(
        replace_nan_with_null(sheet_df), feed.header_space
    )
    missing = sorted(set(feed.headers) - set(normalized_df.columns))
    if missing:
        raise ValueError(f"The {feed.kind} export lacks: {', '.join(missing)}")
    string_columns = [
        F.col(quoted(name)).cast("string").alias(feed.headers.get(name, name))
        for name in normalized_df.columns
        if name != "seq"
    ]
    return normalized_df.select("seq", *string_columns)
