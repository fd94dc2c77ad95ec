"""Builders for small test tables and workbooks. All names and values are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

MONDAY = date(2024, 4, 8)

AUDIT_HEADERS = ["Item Date", "Action Time", "Actor", "Subject", "Action", "From", "To"]
CLOCK_HEADERS = [
    "Name",
    "Staff No",
    "Organisation Group",
    "Payroll Group",
    "Date",
    "Clockings",
    "Comments",
]

_GROUPS = {"organisation_group": "Ops", "payroll_group": "P1"}
_EDIT = {"action_name": "Edit", "from_value": "0800", "to_value": "0815"}

# Default row for each input table. Tests specify only the columns they override.
DEFAULT_ROWS = {
    "clock_history": {"seq": 0, "staff_name": "Ash Lee", "staff_no": 7, **_GROUPS}
    | {"work_date": MONDAY, "clockings": "0800 1700", "comment_text": "", "row_num": 1},
    "audit_history": {
        "seq": 0,
        "item_date": MONDAY,
        "action_time": date(2024, 4, 9),
        "actor": "M1",
        **_EDIT,
    }
    | {"subject_name": "Ash Lee", "cascade_id": 7},
    "clock_export": {
        "seq": 0,
        "export_id": 1,
        "staff_name": "Ash Lee",
        "staff_no": "7",
        **_GROUPS,
    }
    | {"work_date": "Mon 08/04/24", "clockings": "08:00 17:00", "comment_text": ""},
    "audit_export": {
        "seq": 0,
        "export_id": 1,
        "item_date": "Mon 08/04/24",
        "action_time": "09 Apr 2024, 10:15:00",
    }
    | {"actor": "M1", "subject": "Ash Lee [007]", **_EDIT},
    "manager_paths": {"employee_id": "7", "lm_path": "1/2"},
    "landing_files": {
        "file_id": 0,
        "folder_name": "exports",
        "file_name": "__clock__.xlsx",
        "trashed": False,
    }
    | {"uploaded_at": datetime(2025, 5, 1), "file_bytes": b""},
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from row overrides. ``seq`` and ``file_id`` default to the 1-based row number."""
    defaults = DEFAULT_ROWS[table_name]
    records = [
        defaults | {"seq": row_number, "file_id": row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, pa.Table.from_pylist([defaults]).schema)


def make_dataframe(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in DEFAULT_ROWS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_workbook(*rows: Sequence[str | None]) -> bytes:
    """Build a workbook with ``rows`` on its first sheet. Cells that are None are omitted from the file."""
    row_elements = []
    for row_number, row in enumerate(rows, 1):
        cells = [
            f'<c r="{chr(ord("A") + column)}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in enumerate(row)
            if text is not None
        ]
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return make_workbook_from_xml("".join(row_elements))


def make_workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook from row XML. Its first sheet is stored after a dummy sheet that readers must ignore."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    targets = {
        "worksheets/sheet1.xml": "worksheet",
        "worksheets/sheet2.xml": "worksheet",
        "texts.xml": "sharedStrings",
    }
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets.items(), 1)
    )
    sheets = '<sheet name="Data" r:id="rId2"/><sheet name="Notes" r:id="rId1"/>'
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/worksheets/sheet1.xml": "<worksheet><sheetData><row/><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/texts.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)
