"""Tests for reading generated workbooks, including intentionally corrupt files."""

import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftledger.feeds import AUDITS, CLOCKINGS
from shiftledger.plans import workbooks
from shiftledger.sources import xlsx
from shiftledger.sources.landing import download_exports
from shiftledger.sources.tasks import read_sheets
from shiftledger.sources.workbooks import NULL_MARKERS, extract_export_rows
from tests.builders import (
    AUDIT_HEADERS,
    CLOCK_HEADERS,
    make_dataframe,
    make_workbook,
    make_workbook_from_xml,
    write_files,
    write_tables,
)
from tests.support import collect_sorted_rows

CLOCKING_ROW = ["Ash Lee", "7", "Ops", "P1", "Mon 08/04/24", "08:00 17:00", "late"]
FILE = 2**20


def write_landing_files(folder, *contents, name="__clock__.xlsx"):
    return write_tables(
        folder,
        landing_files=[
            {"file_name": name, "file_bytes": content} for content in contents
        ],
    )


def test_preserves_text_and_position_for_all_cell_types(spark, tmp_path):
    shared_strings_xml = "<si><t>Name</t></si><si><r><t> Ash</t></r><r><rPr/><t> &amp; Bo </t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>N/A</t></is></c></row>
        <row r="3"><c r="A3" t="s"><v>1</v></c><c><v>1.50E+3</v></c><c r="AB3" t="str"><f>A1</f><v>x</v></c></row>
        <row><c t="e"><v>#N/A</v></c><c t="inlineStr"><is><t>NULL </t></is></c><c/><c t="b"><v>0</v></c></row>
    """
    assert collect_sorted_rows(
        workbooks.read_workbook_cells(
            spark,
            write_landing_files(
                tmp_path, make_workbook_from_xml(rows_xml, shared_strings_xml)
            ),
        )
    ) == [
        (1, 2, 1, "Name", " Ash & Bo "),
        (1, 2, 2, "N/A", "1.50E+3"),
        (1, 2, 28, None, "x"),
        (1, 3, 2, "N/A", "NULL "),
        (1, 3, 4, None, "0"),
    ]


def test_streaming_parse_matches_in_memory_parse(small_tables, monkeypatch):
    contents = pq.read_table(f"{small_tables}/landing_files.parquet")[
        "file_bytes"
    ].to_pylist()
    in_memory_sheets = list(map(xlsx.first_sheet, contents))
    monkeypatch.setattr(xlsx, "_PARSED_AT_ONCE_BYTES", 0)
    assert (
        any(in_memory_sheets)
        and list(map(xlsx.first_sheet, contents)) == in_memory_sheets
    )


def test_reads_only_delivered_files_matching_feed_keyword(spark, tmp_path):
    excluded_files = [
        {"trashed": True},
        {"folder_name": None},
        {"file_name": "__CLOCK__"},
        {"file_name": "x_clock__"},
    ]
    files = [
        file | {"file_bytes": make_workbook(["h"], ["v"])}
        for file in [*excluded_files, {"file_name": "__audit__clock__"}]
    ]
    tables = write_tables(tmp_path, landing_files=files)
    assert collect_sorted_rows(
        workbooks.read_workbook_cells(spark, tables), "file_id"
    ) == [(5,)]
    assert collect_sorted_rows(
        workbooks.select_exports(spark, tables), "file_id", "kind"
    ) == [(5, "audit"), (5, "clock")]


def test_validation_assigns_first_matching_status(spark, tmp_path):
    valid_workbook = make_workbook(CLOCK_HEADERS, CLOCKING_ROW, [], ["N/A"], ["Total"])
    tables = write_landing_files(
        tmp_path,
        valid_workbook,
        make_workbook([*reversed(CLOCK_HEADERS), None, "b", "Door No"]),
        make_workbook([*CLOCK_HEADERS[1:], "Staff_No"], CLOCKING_ROW),
        make_workbook(["name", *CLOCK_HEADERS[1:-1]]),
        valid_workbook[:-40],
        b"",
        make_workbook_from_xml('<row><c t="s"><v>5</v></c></row>'),
    )
    assert collect_sorted_rows(
        workbooks.validate_workbooks(spark, tables).drop("kind")
    ) == [
        (1, "ok", "", "", 2),
        (2, "ok", "", "Door_No,b", 0),
        (3, "colliding_headers", "Name", "", 1),
        (4, "missing_columns", "Comments,Name", "name", 0),
        *((file_id, "unreadable", None, None, None) for file_id in (5, 6, 7)),
    ]


def test_maps_columns_by_header_and_counts_rejected_files_in_numbering(spark, tmp_path):
    reordered_workbook = make_workbook(
        [*reversed(CLOCK_HEADERS), "Door"],
        [],
        list(reversed(CLOCKING_ROW)),
        [None] * 7 + ["2"],
    )
    clockings_df = workbooks.read_clock_workbooks(
        spark,
        write_landing_files(
            tmp_path, b"broken", reordered_workbook, name="_a/b%20__clock__"
        ),
    )
    assert collect_sorted_rows(clockings_df) == [
        (2 * FILE + 2, 2, *CLOCKING_ROW),
        (2 * FILE + 3, 2, *[None] * 7),
    ]


@pytest.mark.parametrize(
    ("feed", "headers", "query"),
    [
        (AUDITS, AUDIT_HEADERS, workbooks.read_audit_workbooks),
        (CLOCKINGS, CLOCK_HEADERS, workbooks.read_clock_workbooks),
    ],
    ids=["audits", "clockings"],
)
def test_export_table_round_trips_through_workbooks(
    spark, small_tables, tmp_path, feed, headers, query
):
    export_table = pq.read_table(
        f"{small_tables}/{feed.kind}_export.parquet",
        columns=list(feed.headers.values()),
    )
    # XML cannot represent most control characters.
    rows = [
        list(row.values())
        for row in export_table.to_pylist()
        if min("".join(filter(None, row.values())) + " ") >= " "
    ]
    tables = write_landing_files(
        tmp_path,
        make_workbook(headers, *rows[:99]),
        make_workbook(headers, *rows[99:]),
        name=feed.keyword,
    )
    normalized_rows = [
        tuple(None if cell in {"", *NULL_MARKERS} else cell for cell in row)
        for row in rows
    ]
    assert [row[2:] for row in collect_sorted_rows(query(spark, tables))] == list(
        filter(any, normalized_rows)
    )


def test_read_folder_orders_by_name_and_records_rejected_files_once(store, tmp_path):
    files = {
        f"__clock__{name}.xlsx": make_workbook(CLOCK_HEADERS, [name]) for name in "ba"
    }
    folder = write_files(
        tmp_path / "landing", files | {"z__clock__.xlsx": b"broken", "notes.txt": b""}
    )
    for first_only, expected_names in ((True, "a"), (False, "ab"), (False, "ab")):
        sheets = workbooks.read_folder(
            store, folder, [CLOCKINGS], first_only=first_only
        )
        assert [
            name
            for _, name in collect_sorted_rows(
                extract_export_rows(CLOCKINGS, sheets), "seq", "staff_name"
            )
        ] == list(expected_names)
    assert collect_sorted_rows(store.refused_files.read(), "file_name", "status") == [
        ("z__clock__.xlsx", "unreadable")
    ]


def test_tasks_and_spark_resolve_folder_paths_consistently(store, tmp_path):
    folder = write_files(
        tmp_path / "new 100% exports",
        {"__clock__.xlsx": make_workbook(CLOCK_HEADERS, CLOCKING_ROW)},
    )
    for path in (f"file://{folder}/", os.path.relpath(folder)):
        assert (
            extract_export_rows(
                CLOCKINGS, workbooks.read_folder(store, path, [CLOCKINGS])
            ).count()
            == 1
        )


def test_file_names_over_filesystem_limit_keep_order_and_are_recorded_in_full(
    spark, store, tmp_path
):
    file_names = [f"__clock__{'é' * 150}{suffix}" for suffix in "cba"]
    contents = [
        b"broken",
        make_workbook(CLOCK_HEADERS, ["b"]),
        make_workbook(CLOCK_HEADERS, ["a"]),
    ]
    files_df = make_dataframe(
        spark,
        "landing_files",
        *({"file_name": n, "file_bytes": c} for n, c in zip(file_names, contents)),
    )
    sheets = workbooks.read_folder(
        store, download_exports(files_df, str(tmp_path / "landing")), [CLOCKINGS]
    )
    assert collect_sorted_rows(
        extract_export_rows(CLOCKINGS, sheets), "seq", "staff_name"
    ) == [(FILE + 1, "a"), (2 * FILE + 1, "b")]
    assert collect_sorted_rows(store.refused_files.read(), "file_name") == [
        (file_names[0],)
    ]


def test_decoding_allocates_memory_only_for_populated_cells(spark, tmp_path):
    content = make_workbook_from_xml(
        "".join(
            f'<row r="{row}"><c r="XFD{row}"><v>1</v></c></row>'
            for row in range(1, 2002)
        )
    )
    tracemalloc.start()
    try:
        list(
            read_sheets(
                [pa.record_batch({"file_id": [1], "file_bytes": [content]})],
                None,
                NULL_MARKERS,
            )
        )
        assert tracemalloc.get_traced_memory()[1] < 20 * 2**20
    finally:
        tracemalloc.stop()
    cells_df = workbooks.read_workbook_cells(
        spark, write_landing_files(tmp_path, content)
    )
    assert collect_sorted_rows(cells_df.groupBy("column_no", "header").count()) == [
        (16_384, "1", 2000)
    ]


def test_preserves_all_rows_across_multiple_batches(spark, tmp_path):
    tables = write_landing_files(
        tmp_path,
        make_workbook(CLOCK_HEADERS, *([str(number)] for number in range(1, 12_002))),
    )
    assert collect_sorted_rows(
        workbooks.validate_workbooks(spark, tables), "data_rows"
    ) == [(12_001,)]
    cells = collect_sorted_rows(
        workbooks.read_workbook_cells(spark, tables), "data_row", "cell_text"
    )
    assert cells == [(number, str(number)) for number in range(1, 12_002)]


def test_ingests_arbitrarily_named_extra_columns_into_history(spark, tmp_path):
    existing_row = [*CLOCKING_ROW[:6], None]
    contents = [
        make_workbook(
            [*CLOCK_HEADERS, "Door No.", "seq"],
            [*existing_row, "1"],
            [*CLOCKING_ROW, "1"],
            [*CLOCKING_ROW, "2", "x"],
        ),
        make_workbook(
            [*CLOCK_HEADERS, "door no.", "_code", "load no"],
            CLOCKING_ROW,
            [*CLOCKING_ROW, "3", "`", "y"],
        ),
    ]
    files = [{"file_bytes": content} for content in contents]
    tables = write_tables(
        tmp_path, landing_files=files, clock_history=[{"comment_text": None}]
    )
    assert collect_sorted_rows(
        workbooks.ingest_extra_columns(spark, tables), "comment_text", "extras"
    ) == [
        ("late", ""),
        ("late", "Door_No.=1"),
        ("late", "Door_No.=2\nseq=x"),
        ("late", "_code=`\ndoor_no.=3\nload_no=y"),
    ]
