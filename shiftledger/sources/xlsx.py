"""Parse a single XLSX workbook inside a Spark task. Spark has no reader for the format, which is zipped XML."""

from __future__ import annotations

import io
import lzma
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# XLSX format limits, which also bound the processing time and memory needed per file.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_PARSED_AT_ONCE_BYTES = 2**22
_LETTER_VALUES = {
    letter: value for value, letter in enumerate(string.ascii_uppercase, 1)
}

# Exceptions that parsing a truncated upload, an encrypted archive or a non-XLSX file can raise.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def first_sheet(content: bytes) -> dict[int, dict[int, str]] | None:
    """Return the text of the first sheet's non-empty cells by row and column number, or None if unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_path, strings_path = _locate_first_sheet(archive)
            shared_strings = (
                [
                    _extract_plain_text(item)
                    for item in _iter_elements(archive, strings_path, "si")
                ]
                if strings_path
                else []
            )
            rows, row_no = {}, 0
            for row in _iter_elements(archive, sheet_path, "row"):
                row_no = _within(int(row.get("r", row_no + 1)), MAX_ROWS)
                rows[row_no] = _cells(row, shared_strings)
            return rows
    except _DAMAGE:
        return None


def _locate_first_sheet(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet in workbook order and of the shared strings table, if any."""
    has_root_rels = "_rels/.rels" in archive.namelist()
    workbook_path = (
        _read_relationships(archive, "")["officeDocument"]
        if has_root_rels
        else "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {_local_name(name): value for name, value in sheet.items()}
    return relationships[attributes["id"]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, member: str) -> dict[str, str]:
    """Return the relationship targets of ``member`` that exist in the archive, keyed by both ID and type."""
    folder, name = posixpath.split(member)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        if target in archive.namelist():
            relationships[rel.attrib["Id"]] = relationships[
                posixpath.basename(rel.get("Type", ""))
            ] = target
    return relationships


def _iter_elements(
    archive: zipfile.ZipFile, member: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with the given tag name. Large members are streamed, clearing each element after use."""
    if archive.getinfo(member).file_size <= _PARSED_AT_ONCE_BYTES:
        root = ElementTree.fromstring(archive.read(member))
        yield from root.iter(_namespace(root) + name)
        return
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(name) and _local_name(element.tag) == name:
                yield element
                element.clear()


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> dict[int, str]:
    namespace = _namespace(row)
    inline_tag = f"{namespace}is"
    value_tag = f"{namespace}v"
    text_by_column, column_no = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column_no = _column_number(cell.get("r", "")) or column_no + 1
        inline_string = cell.find(inline_tag)
        text = (
            cell.findtext(value_tag)
            if inline_string is None
            else _extract_plain_text(inline_string)
        )
        if text and cell.get("t") == "s":
            text = shared_strings[int(text)]
        if text:
            text_by_column[_within(column_no, MAX_COLUMNS)] = text
    return text_by_column


def _extract_plain_text(element: ElementTree.Element) -> str:
    """Concatenate a string element's rich text runs, skipping phonetic hints."""
    text = ""
    for child in element:
        name = _local_name(child.tag)
        if name == "t":
            text += child.text or ""
        elif name == "r":
            text += _extract_plain_text(child)
    return text


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + _LETTER_VALUES[letter]
    return number


def _within(number: int, limit: int) -> int:
    if not 1 <= number <= limit:
        raise ValueError(f"{number} lies outside the sheet")
    return number


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
