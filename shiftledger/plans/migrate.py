"""Migrate from a legacy warehouse that uses export headers as column names, and support its existing consumers.

Legacy tables have columns such as ``ItemDate`` or ``Staff_No``, may store dates as timestamps and ids as floats, and
do not record arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shiftledger.feeds import AUDITS, CLOCKINGS, Feed
from shiftledger.functions.text import as_text, coerce_id
from shiftledger.operators.cleaning import replace_nan_with_null
from shiftledger.operators.ordering import SEQ_RANGE_PER_FILE, assign_seq
from shiftledger.plans.history import HistoryMetadata, append_and_dedup
from shiftledger.schemas import FISCAL_WEEK_COLUMNS, NUMBER
from shiftledger.sources.store import Store

# Maps legacy headers to stored column names for export, derived and lookup columns.
HEADER_TO_COLUMN = {
    **AUDITS.headers,
    **CLOCKINGS.headers,
    "FinancialYear": "financial_year",
    "WeekNumber": "week_number",
    "SubjectName": "subject_name",
    "CascadeId": "cascade_id",
    "EmployeeId": "employee_id",
    "LM_Path": "lm_path",
}


def rename_from_headers(df: DataFrame) -> DataFrame:
    """Rename legacy headers to their stored column names."""
    return df.withColumnsRenamed(HEADER_TO_COLUMN)


def rename_to_headers(df: DataFrame) -> DataFrame:
    """Rename stored columns to their legacy headers, for dashboards that depend on them."""
    return df.withColumnsRenamed(
        {name: header for header, name in HEADER_TO_COLUMN.items()}
    )


def read_lookup(spark: SparkSession, table: str) -> DataFrame:
    """Read the line-manager lookup from a catalog table or Parquet path, accepting legacy or stored column names."""
    is_catalog_table = all(
        map(str.isidentifier, table.split("."))
    ) and spark.catalog.tableExists(table)
    return rename_from_headers(
        spark.table(table) if is_catalog_table else spark.read.parquet(table)
    )


def import_history(store: Store, feed: Feed, location: str) -> int:
    """Append the cleaned rows of the Parquet table at ``location`` to the feed's history; return the new row count.

    Rows are sequenced in file and row order, and no cutoff is applied. Extra columns are preserved.
    """
    history = store.history(feed)
    source_df = store.spark.read.parquet(location)
    required_fields = [
        field
        for field in feed.history_schema
        if field.name not in ("seq", *FISCAL_WEEK_COLUMNS)
    ]
    missing_columns = {field.name for field in required_fields}.difference(
        rename_from_headers(source_df).columns
    )
    if missing_columns:
        raise ValueError(
            f"The table at {location} lacks: {', '.join(sorted(missing_columns))}"
        )

    metadata = HistoryMetadata.completed(history)
    df = replace_nan_with_null(
        rename_from_headers(assign_seq(source_df, start=metadata.next_seq))
    ).drop("row_num", *FISCAL_WEEK_COLUMNS)
    df = df.withColumns(
        {field.name: _cast_to_declared_type(field) for field in required_fields}
    )
    next_seq = metadata.next_seq + SEQ_RANGE_PER_FILE * len(source_df.inputFiles())
    new_metadata = metadata.changed(distinct=True, next_seq=next_seq, stream_start=None)
    return append_and_dedup(history, feed, df, metadata.next_seq, new_metadata)


def _cast_to_declared_type(field: StructField) -> Column:
    column = F.col(field.name)
    return (
        coerce_id(as_text(column))
        if field.dataType == NUMBER
        else column.cast(field.dataType)
    )
