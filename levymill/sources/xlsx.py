"""Parse ``.xlsx`` files into rows of strings, in Python on the executors.

This module imports nothing from the package, so it can be pickled by value for the executors.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from datetime import datetime, timedelta
from math import floor
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# The epoch for spreadsheet serial dates, and the built-in formats that display them as dates.
SERIAL_EPOCH = datetime(1899, 12, 30)
DATE_FORMAT_ID = "14"
DATETIME_FORMAT_ID = "22"
OTHER_DATE_FORMAT_IDS = ("15", "16", "17")
# The epoch for workbooks that use the 1904 date system.
SERIAL_EPOCH_1904 = datetime(1904, 1, 1)
MAX_COLUMNS = 16_384

ROWS_PER_PAGE = 2_000
ROWS_PER_BATCH = 50_000

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_STRING_LIST_TYPE = pa.list_(pa.string())
_PAGE_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "sheet_names": _STRING_LIST_TYPE,
        "sheet_no": pa.int32(),
        "header": _STRING_LIST_TYPE,
        "rows": pa.list_(
            pa.struct(
                {
                    "row_no": pa.int32(),
                    "cells": _STRING_LIST_TYPE,
                    "kinds": _STRING_LIST_TYPE,
                }
            )
        ),
    }
)

SheetRow = tuple[int, list[str | None], list[str | None]]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"bad column name {letters!r}")
    return number


def _to_builtin_date_format(format_code: str) -> str | None:
    """Map a custom format to the built-in date or datetime format ID, or ``None`` if not a date."""
    symbols = set(re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code).lower())
    if symbols.isdisjoint("yd"):
        return None
    return DATE_FORMAT_ID if symbols.isdisjoint("hs") else DATETIME_FORMAT_ID


def _parse_numeric_cell(
    raw_value: str, format_id: str | None, epoch: datetime
) -> tuple[str, str]:
    try:
        if format_id == DATE_FORMAT_ID:
            return (
                epoch + timedelta(days=floor(float(raw_value)))
            ).date().isoformat(), "date"
        if format_id == DATETIME_FORMAT_ID:
            seconds = floor(float(raw_value) * 86_400 + 0.5)
            return (epoch + timedelta(seconds=seconds)).isoformat(" "), "datetime"
    except OverflowError:
        return raw_value, "number"
    return raw_value, "number"


class Workbook:
    """An open workbook. ``sheets`` lists each tab's name and archive member, in tab order.

    Numbers in the two common built-in date formats are parsed as dates. With ``any_date_format``,
    every date format is recognized and the workbook's own date system is used.
    """

    def __init__(self, content: bytes, any_date_format: bool = False):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        workbook_xml = self._parse(workbook_part)
        relationships = self._links(workbook_part)
        self._ns = workbook_xml.tag.removesuffix("workbook")
        self.sheets = [
            (sheet.attrib["name"], relationships[value])
            for sheet in workbook_xml.iter(f"{self._ns}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        ]
        if not self.sheets:
            raise ValueError("the workbook has no sheets")
        shared_strings = self._parse(relationships.get("sharedStrings")).iter(
            f"{self._ns}si"
        )
        self._strings = [self._text(item) for item in shared_strings]
        styles, self._epoch, format_overrides = (
            self._parse(relationships.get("styles")),
            SERIAL_EPOCH,
            {},
        )
        if any_date_format:
            format_overrides = dict.fromkeys(OTHER_DATE_FORMAT_IDS, DATE_FORMAT_ID)
            for custom_format in styles.iterfind(f"{self._ns}numFmts/{self._ns}numFmt"):
                format_overrides[custom_format.get("numFmtId")] = (
                    _to_builtin_date_format(custom_format.get("formatCode", ""))
                )
            if any(
                props.get("date1904") in ("1", "true")
                for props in workbook_xml.iter(f"{self._ns}workbookPr")
            ):
                self._epoch = SERIAL_EPOCH_1904
        format_ids = [
            xf.get("numFmtId")
            for xf in styles.iterfind(f"{self._ns}cellXfs/{self._ns}xf")
        ]
        self._formats = {
            str(style_index): format_overrides.get(format_id, format_id)
            for style_index, format_id in enumerate(format_ids)
        }

    def _parse(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(part))
            if part
            else Element("absent")
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return the archive members a part references, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        members = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            member = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            members[rel.attrib["Id"]] = members[
                posixpath.basename(rel.attrib["Type"])
            ] = member
        return members

    def _text(self, item: Element) -> str:
        text_runs = [item, *item.findall(f"{self._ns}r")]
        return "".join(run.findtext(f"{self._ns}t", "") for run in text_runs)

    def _cell(self, cell: Element) -> tuple[str, str]:
        raw_value = cell.findtext(f"{self._ns}v", "")
        match cell.get("t", "n"):
            case "inlineStr":
                return "".join(map(self._text, cell.findall(f"{self._ns}is"))), "text"
            case "s" if raw_value:
                return self._strings[int(raw_value)], "text"
            case "n" if raw_value:
                return _parse_numeric_cell(
                    raw_value, self._formats.get(cell.get("s", "0")), self._epoch
                )
            case "b" if raw_value:
                return "TRUE" if raw_value in ("1", "true") else "FALSE", "boolean"
            case "e":
                return raw_value, "error"
            case _:
                return raw_value, "text"

    def rows(self, part: str) -> Iterator[SheetRow]:
        """Yield a sheet's non-empty rows, padding missing and empty cells with nulls."""
        row_no, row_tag = 0, f"{self._ns}row"
        with self._archive.open(part) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != row_tag:
                    continue
                row_no, column, cells_by_column = int(row.get("r", row_no + 1)), 0, {}
                for cell in row.findall(f"{self._ns}c"):
                    letters = cell.get("r", "").rstrip("0123456789")
                    column = _column_number(letters) if letters else column + 1
                    if (value := self._cell(cell))[0]:
                        cells_by_column[column] = value
                row.clear()
                if cells_by_column:
                    cells = [
                        cells_by_column.get(index + 1, (None, None))
                        for index in range(max(cells_by_column))
                    ]
                    yield row_no, [value for value, _ in cells], [
                        kind for _, kind in cells
                    ]


def parse_workbook_pages(
    content: bytes | None, any_date_format: bool, with_rows: bool
) -> list[dict]:
    """Parse a workbook into pages of rows, at least one per sheet, or one error page if corrupt.

    If ``with_rows`` is false, rows are still read to detect corruption but are not kept in memory.
    Null content produces one empty page.
    """
    if content is None:
        return [{"rows": []}]
    try:
        workbook = Workbook(content, any_date_format)
        max_rows = None if with_rows else 0
        sheets = [
            list(deque(workbook.rows(part), max_rows)) for _, part in workbook.sheets
        ]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return [{"problem": f"damaged workbook: {error}", "rows": []}]
    return [
        {
            "sheet_names": [name for name, _ in workbook.sheets],
            "sheet_no": sheet_no,
            "header": next((cells for row_no, cells, _ in rows if row_no == 1), []),
            "rows": rows[start : start + ROWS_PER_PAGE],
        }
        for sheet_no, rows in enumerate(sheets, start=1)
        for start in range(0, max(len(rows), 1), ROWS_PER_PAGE)
    ]


def unpack_batches(
    batches: Iterator[pa.RecordBatch], any_date_format: bool, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Replace ``file_bytes`` with the parsed page columns, limiting the size of output batches."""
    for batch in batches:
        file_indices, pages, row_count = [], [], 0
        for file_index, content in enumerate(batch["file_bytes"]):
            for page in parse_workbook_pages(
                content.as_py(), any_date_format, with_rows
            ):
                file_indices.append(file_index)
                pages.append(page)
                row_count += len(page["rows"])
                if row_count >= ROWS_PER_BATCH:
                    yield _build_page_batch(batch, file_indices, pages)
                    file_indices, pages, row_count = [], [], 0
        if pages:
            yield _build_page_batch(batch, file_indices, pages)


def _build_page_batch(
    batch: pa.RecordBatch, file_indices: list[int], pages: list[dict]
) -> pa.RecordBatch:
    files = batch.drop_columns("file_bytes").take(file_indices)
    page_batch = pa.RecordBatch.from_pylist(pages, schema=_PAGE_SCHEMA)
    return pa.record_batch(
        files.columns + page_batch.columns, files.schema.names + _PAGE_SCHEMA.names
    )
