"""Helpers for building small XLSX workbooks."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _links(*targets):
    relationships = [
        f'<Relationship Id="rId{n}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    ]
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def _cell(cell_ref, value):
    if isinstance(value, date):
        return f'<c r="{cell_ref}" s="3"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'


def _build_sheet_xml(rows):
    if isinstance(rows, str):
        return rows
    xml_rows = []
    for row_no, row in enumerate(rows, start=1):
        cells = [
            _cell(f"{chr(65 + n)}{row_no}", v)
            for n, v in enumerate(row)
            if v is not None
        ]
        xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return "".join(xml_rows)


def workbook(sheets, shared_strings=""):
    """Build an XLSX file as bytes. Each sheet is a list of rows of strings and dates, or row XML.

    Style 1 formats a number as a date, style 2 as a datetime, and style 3 as a custom date.
    """
    tabs = [
        f'<sheet name={quoteattr(name)} r:id="rId{n}"/>'
        for n, name in enumerate(sheets)
    ]
    # Number the ZIP members in reverse tab order so that readers must resolve the relationships.
    members = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}">'
            f"<sheets>{''.join(tabs)}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _links(
            *[("worksheet", member) for member in members],
            ("styles", "styles.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
            '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="22"/>'
            '<xf numFmtId="164"/></cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for member, rows in zip(members, sheets.values(), strict=True):
        sheet_data = f"<sheetData>{_build_sheet_xml(rows)}</sheetData>"
        parts[f"xl/{member}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{sheet_data}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
