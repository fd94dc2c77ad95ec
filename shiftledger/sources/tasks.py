"""Executor-side functions that move landed files and decode them into Arrow record batches.

Files are accessed through ``pyarrow.fs`` because Spark's file sources skip names that start with an
underscore, as most export file names do.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from shiftledger.sources import xlsx

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000
_ROWS_PER_CHUNK = 50
_MAX_SAVED_NAME_LENGTH = 100
_STRING_LIST_TYPE = pa.list_(pa.string())
_SHEET_ROWS_TYPE = pa.list_(
    pa.struct({"data_row": pa.int64(), "cells": pa.map_(pa.int32(), pa.string())})
)

LISTING_SCHEMA = pa.schema(
    {
        "file_id": "int64",
        "file_name": "string",
        "path": "string",
        "size_bytes": "int64",
        "modified_ns": "int64",
    }
)
SHEET_CHUNK_SCHEMA = pa.schema(
    {
        "is_first": pa.bool_(),
        "headers": _STRING_LIST_TYPE,
        "data_rows": pa.int64(),
        "rows": _SHEET_ROWS_TYPE,
    }
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow filesystem and a path within it."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", location).rstrip("/"))


def save_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's bytes under ``part=<n>/file_id=<id>`` and yield a listing with the original file names.

    Names on disk are sanitized and truncated to be valid on any filesystem. Each file is written under a temporary
    name and then renamed, so a failed or retried task never leaves a partial file at the final path.
    """
    filesystem, root = resolve_filesystem(folder)
    temp_name = f"unfinished-{uuid.uuid4().hex}"
    for batch in batches:
        saved_files = []
        for file in batch.to_pylist():
            parent = f"part={file['part']}/file_id={file['file_id']}"
            path = f"{parent}/{re.sub('[^A-Za-z0-9_.-]', '-', file['file_name'][:_MAX_SAVED_NAME_LENGTH])}"
            filesystem.create_dir(f"{root}/{parent}")
            with filesystem.open_output_stream(
                f"{root}/{parent}/{temp_name}", compression=None
            ) as stream:
                stream.write(file["file_bytes"])
            filesystem.move(f"{root}/{parent}/{temp_name}", f"{root}/{path}")
            saved_files.append(
                _to_listing_row(filesystem.get_file_info(f"{root}/{path}"))
                | file
                | {"path": path}
            )
        yield pa.RecordBatch.from_pylist(saved_files, LISTING_SCHEMA)


def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the files in each ``folder``, non-recursively."""
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        filesystem, root = resolve_filesystem(folder)
        entries = filesystem.get_file_info(fs.FileSelector(root))
        for start in range(0, len(entries), _ROWS_PER_BATCH):
            files = [
                _to_listing_row(entry)
                for entry in entries[start : start + _ROWS_PER_BATCH]
                if entry.is_file
            ]
            yield pa.RecordBatch.from_pylist(files, LISTING_SCHEMA)


def _to_listing_row(file: fs.FileInfo) -> dict:
    return {
        "file_name": file.base_name,
        "path": file.base_name,
        "size_bytes": file.size,
        "modified_ns": file.mtime_ns,
    }


def read_sheets(
    batches: Iterator[pa.RecordBatch], folder: str | None, null_markers: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode one file at a time, from its ``file_bytes`` or, if ``folder`` is given, from its relative ``path``.

    The other input columns are passed through to each of the file's chunks.
    """
    filesystem, root = resolve_filesystem(folder) if folder else (None, None)
    source_col = "path" if folder else "file_bytes"

    def read_content(source: pa.Scalar) -> bytes:
        if not folder:
            return source.as_py()
        with filesystem.open_input_stream(
            f"{root}/{source.as_py()}", compression=None
        ) as stream:
            return stream.read()

    for batch in batches:
        files = batch.drop_columns([source_col])
        file_indices = []
        chunks = []
        row_count = 0
        for index, source in enumerate(batch.column(source_col)):
            for chunk in _iter_chunks(
                xlsx.first_sheet(read_content(source)), null_markers
            ):
                file_indices.append(index)
                chunks.append(chunk)
                row_count += len(chunk["rows"])
                if row_count >= _ROWS_PER_BATCH:
                    yield _to_record_batch(files.take(file_indices), chunks)
                    file_indices, chunks, row_count = [], [], 0
        if chunks:
            yield _to_record_batch(files.take(file_indices), chunks)


def _iter_chunks(
    sheet: dict[int, dict[int, str]] | None, null_markers: Collection[str]
) -> Iterator[dict]:
    if sheet is None:
        yield {"is_first": True, "rows": []}
        return

    def pop_cells(row_no: int) -> list[tuple[int, str]]:
        return [
            (column, text)
            for column, text in sheet.pop(row_no).items()
            if text not in null_markers
        ]

    header_row = sheet.pop(1, {})
    headers = [
        header_row.get(column + 1) for column in range(max(header_row, default=0))
    ]
    non_empty_rows = [
        row_no
        for row_no, cells in sheet.items()
        if any(text not in null_markers for text in cells.values())
    ]
    for start in range(0, len(non_empty_rows) or 1, _ROWS_PER_CHUNK):
        rows = [
            (row_no - 1, pop_cells(row_no))
            for row_no in non_empty_rows[start : start + _ROWS_PER_CHUNK]
        ]
        yield {
            "is_first": start == 0,
            "headers": headers,
            "data_rows": len(non_empty_rows),
            "rows": rows,
        }


def _to_record_batch(files: pa.RecordBatch, chunks: list[dict]) -> pa.RecordBatch:
    decoded = pa.RecordBatch.from_pylist(chunks, SHEET_CHUNK_SCHEMA)
    return pa.record_batch(
        [*files.columns, *decoded.columns], [*files.column_names, *decoded.column_names]
    )
