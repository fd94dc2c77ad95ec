"""Read many workbooks as one DataFrame. Python tasks decode the files; Spark validates and maps the headers."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shiftledger.feeds import FEEDS, Feed
from shiftledger.operators.cleaning import PROVENANCE_COLUMNS
from shiftledger.session import spread, get_parallelism
from shiftledger.sources.staging import HadoopFileSystem
from shiftledger.sources.tasks import SHEET_CHUNK_SCHEMA, read_sheets
from shiftledger.sources.xlsx import MAX_COLUMNS, MAX_ROWS

# Strings that spreadsheet tools write for a missing value.
NULL_MARKERS = frozenset(
    "NA,N/A,n/a,#NA,#N/A,#N/A N/A,<NA>,NULL,null,None,NaN,nan,-NaN,-nan,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(
        ","
    )
)


def read_sheet_chunks(
    files_df: DataFrame,
    folder: str | None = None,
    null_markers: Collection[str] = NULL_MARKERS,
) -> DataFrame:
    """Decode the first sheet of every file, from ``file_bytes`` or from its ``path`` within ``folder``.

    Each file produces one or more chunks, the first flagged ``is_first``. A chunk holds the file's ``headers``, its
    ``data_rows`` count and a few dozen of its ``rows``, so headers are matched once per chunk rather than once per
    row. Each row maps the column numbers of its non-null cells to their text. Null ``headers`` mean that the file is
    not a readable workbook.
    """
    spark = files_df.sparkSession
    passthrough_schema = files_df.drop("path" if folder else "file_bytes").schema
    # Spark underestimates the work for rows that only hold a path, so set the partition count explicitly.
    partitioned_df = (
        files_df.repartition(get_parallelism(spark)) if folder else spread(files_df)
    )
    decode = partial(
        read_sheets,
        folder=folder and HadoopFileSystem(spark, folder).qualified(folder),
        null_markers=null_markers,
    )
    return partitioned_df.mapInArrow(
        decode,
        StructType([*passthrough_schema, *from_arrow_schema(SHEET_CHUNK_SCHEMA)]),
    )


def explode_sheet_cells(chunks_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its position in the sheet and its column header."""
    rows_df = chunks_df.select("file_id", "headers", F.inline("rows"))
    cells_df = rows_df.select(
        "file_id",
        "data_row",
        "headers",
        F.explode("cells").alias("column_no", "cell_text"),
    )
    return cells_df.select(
        "file_id",
        "data_row",
        F.col("column_no").cast("bigint"),
        F.try_element_at("headers", "column_no").alias("header"),
        "cell_text",
    )


def validate_files(chunks_df: DataFrame) -> DataFrame:
    """Return one row per file and kind, with any missing or extra headers. ``status`` decides whether it is loaded."""
    required_headers = _value_by_feed_kind(
        {feed: F.lit(list(feed.headers)) for feed in FEEDS}
    )
    space_replacement = _value_by_feed_kind(
        {feed: F.lit(feed.header_space) for feed in FEEDS}
    )
    actual_headers = F.array_compact(_normalized_headers(space_replacement))
    missing_headers = F.array_except(required_headers, actual_headers)
    status = (
        F.when(F.col("headers").isNull(), "unreadable")
        .when(_has_duplicates(actual_headers), "colliding_headers")
        .when(F.size(missing_headers) > 0, "missing_columns")
        .otherwise("ok")
    )
    validation_cols = {
        "status": status,
        "missing_headers": F.array_join(F.sort_array(missing_headers), ","),
        "extra_headers": F.array_join(
            F.sort_array(F.array_except(actual_headers, required_headers)), ","
        ),
    }
    return (
        chunks_df.where("is_first")
        .withColumns(validation_cols)
        .drop("is_first", "headers", "rows")
    )


def extract_export_rows(
    feed: Feed,
    chunks_df: DataFrame,
    extra_cols: Mapping[str, str] | None = None,
    carried: Iterable[str] = (),
) -> DataFrame:
    """Extract the raw rows of the feed's valid workbooks, resolving columns by header.

    ``chunks_df`` must include ``file_no``, which is combined with the row number into the arrival order ``seq``.
    ``extra_cols`` maps extra headers to output column names; each such column records its header as metadata.
    The file-level ``carried`` columns are passed through to every row.
    """
    extra_cols = extra_cols or {}
    headers = [*feed.headers, *extra_cols]
    positions = F.transform(
        F.lit(headers), lambda header: F.array_position("_names", header).cast("int")
    )

    def get_cell(header: str) -> Column:
        return F.expr(f"try_element_at(cells, _places[{headers.index(header)}])")

    rows_df = (
        _filter_valid_sheets(feed, chunks_df)
        .withColumn("_places", positions)
        .select("*", F.inline("rows"))
    )
    return rows_df.select(
        (F.col("file_no") * MAX_ROWS + F.col("data_row")).alias("seq"),
        "file_id",
        *carried,
        *(get_cell(header).alias(name) for header, name in feed.headers.items()),
        *(
            get_cell(header).alias(name, metadata={"header": header})
            for header, name in extra_cols.items()
        ),
    )


def get_extra_columns(table_schema: StructType) -> dict[str, str]:
    """Return the header-to-column-name mapping for the extra columns already added to a table."""
    return {
        column.metadata["header"]: column.name
        for column in table_schema
        if "header" in column.metadata
    }


def discover_extra_columns(
    feed: Feed,
    chunks_df: DataFrame,
    table_schema: StructType,
    reserved: Iterable[str] = (),
) -> dict[str, str]:
    """Map each extra header in the feed's valid workbooks to a column name.

    The header is used as is unless it collides with another column under Spark's case-insensitive resolution.
    """
    extra_headers = F.array_except(F.array_compact("_names"), F.lit(list(feed.headers)))
    headers_df = (
        _filter_valid_sheets(feed, chunks_df.where("is_first"))
        .select(F.explode(extra_headers))
        .distinct()
    )
    headers = sorted(row[0] for row in headers_df.take(MAX_COLUMNS + 1))
    if len(headers) > MAX_COLUMNS:
        raise ValueError(
            f"The {feed.kind} workbooks have more different headers than a table can have columns."
        )

    extra_cols = get_extra_columns(table_schema)
    builtin_cols = [
        *feed.history_schema.names,
        *feed.headers.values(),
        *PROVENANCE_COLUMNS,
        "row_num",
        "reason",
        "first_seq",
    ]
    reserved = [*reserved, *table_schema.names, *builtin_cols]
    for header in headers:
        if header not in extra_cols:
            extra_cols[header] = _unique_column_name(
                header, [*reserved, *extra_cols.values()]
            )
    return {header: extra_cols[header] for header in headers}


def _unique_column_name(header: str, existing_names: Iterable[str]) -> str:
    """Return an unused column name. A leading underscore is reserved for the operators' temporary columns."""
    used_names = {name.casefold() for name in existing_names}
    base_name = name = (
        f"extra{header}" if header.startswith("_") or not header else header
    )
    suffix = 1
    while name.casefold() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def _filter_valid_sheets(feed: Feed, chunks_df: DataFrame) -> DataFrame:
    """Keep the chunks of the feed's valid files. Every chunk includes its file's headers, so no join is needed."""
    normalized_df = chunks_df.where(F.col("kind") == feed.kind).withColumn(
        "_names", _normalized_headers(F.lit(feed.header_space))
    )
    has_required_headers = (
        F.size(F.array_except(F.lit(list(feed.headers)), "_names")) == 0
    )
    return normalized_df.where(
        has_required_headers & ~_has_duplicates(F.array_compact("_names"))
    )


def _normalized_headers(space_replacement: Column) -> Column:
    return F.transform(
        "headers", lambda header: F.replace(header, F.lit(" "), space_replacement)
    )


def _has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def _value_by_feed_kind(values: Mapping[Feed, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == feed.kind, value) for feed, value in values.items())
    )
