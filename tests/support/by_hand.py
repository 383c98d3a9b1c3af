"""Plain Python reference implementation of file ingestion, used to validate the Spark jobs."""

import csv
import html
import io
import re
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

WHITESPACE = " \t\r\n\u00a0"
FILE_KIND_BY_PREFIX = {
    "Order details_": "orders",
    "Device Sales Ranking Details_": "device_export",
    "Tax_Class_": "policy",
    "Calculator_": "calculator",
}
SHEET_NAME_PATTERNS = {
    "orders": ["Orders", "Order details", "Order Details", "Order details_.*"],
    "tax_class": ["Tax_Class", "Tax Class", "TaxClass"],
    "machine_map": ["Machine_Map", "Machine Map", "Machines"],
    "jurisdiction_rates": ["Jurisdiction_Rates", "Rates", "Jurisdiction Rates"],
}
JURISDICTION_HEADERS = (
    "Jurisdiction_Code",
    "Jurisdiction",
    "JurisdictionCode",
    "Jurisdiction Code",
)


def trim(text):
    return text and text.strip(WHITESPACE)


def round_half_even(value, places):
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_EVEN)


def number(text, places=2):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", trim(text) or ""):
        value = Decimal(trim(text))
        return round_half_even(value, places) if abs(value) < 10**9 else None
    return None


def integer(text):
    is_int32 = (
        re.fullmatch(r"[+-]?[0-9]+", trim(text) or "")
        and -(2**31) <= int(trim(text)) < 2**31
    )
    return int(trim(text)) if is_int32 else None


def parse_datetime(text, pattern, date_format):
    if match := re.match(pattern, trim(text) or "", re.ASCII):
        with suppress(ValueError):
            return datetime.strptime(match[1], date_format)
    return None


def day(text):
    parsed = parse_datetime(text, r"(\d{4}-\d\d-\d\d)([ T]|\Z)", "%Y-%m-%d")
    parsed = parsed or parse_datetime(text, r"(\d\d?/\d\d?/\d{4})([ T]|\Z)", "%m/%d/%Y")
    return parsed and parsed.date()


def _extract_text(xml):
    return html.unescape(
        "".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.DOTALL))
    )


def _cell(attributes, body, shared_strings):
    raw_value = html.unescape("".join(re.findall(r"<v>(.*?)</v>", body, re.DOTALL)))
    if 't="inlineStr"' in attributes:
        return "text", _extract_text(body)
    if not raw_value or 't="str"' in attributes:
        return "text", raw_value
    if 't="s"' in attributes:
        return "text", shared_strings[int(raw_value)]
    if 't="b"' in attributes:
        return "boolean", ["FALSE", "TRUE"][int(raw_value)]
    if 't="e"' in attributes:
        return "error", raw_value
    excel_epoch = datetime(1899, 12, 30)
    if 's="1"' in attributes:
        return "date", f"{excel_epoch + timedelta(int(Decimal(raw_value))):%Y-%m-%d}"
    if 's="2"' in attributes:
        return "datetime", str(
            excel_epoch + timedelta(seconds=round(Decimal(raw_value) * 86400))
        )
    return "number", raw_value


def _sheets(content):
    """``{sheet name: {(row, column): (kind, value)}}``, or ``None`` for a damaged workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )
    if any(xml.count("<row") != xml.count("</row>") for xml in parts.values()):
        return None
    string_items = re.findall(
        r"<si>(.*?)</si>", parts["xl/sharedStrings.xml"], re.DOTALL
    )
    shared_strings = [_extract_text(item) for item in string_items]
    rels = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        cells = sheets[html.unescape(name)] = {}
        pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
        for letters, row, attributes, body in re.findall(
            pattern, parts[f"xl/{rels[rel_id]}"], re.S
        ):
            column = sum(26**n * (ord(c) - 64) for n, c in enumerate(reversed(letters)))
            if (cell := _cell(attributes, body, shared_strings))[1]:
                cells[int(row), column] = cell
    return sheets


class Records(list):
    """A list of row dicts keyed by trimmed column name, with the ``header`` and sheet ``name``."""

    def __init__(self, header, rows, name=None):
        self.header = [trim(cell) for cell in header]
        self.name = name
        super().__init__(
            {key: row[self.header.index(key)] or None for key in self.header}
            for row in rows
        )

    def first_of(self, *headers):
        return next((header for header in headers if header in self.header), None)

    def leftmost_of(self, *headers):
        return next((header for header in self.header if header in headers), None)


class ImportFile:
    """A parsed import file. ``records`` is ``None`` if the file is ignored or unreadable."""

    def __init__(self, file_path, received_at, file_bytes):
        self.path = file_path
        self.received_at = received_at
        self.content = file_bytes
        name = file_path.rpartition("/")[2]
        self.kind = next(
            (
                kind
                for prefix, kind in FILE_KIND_BY_PREFIX.items()
                if name.startswith(prefix)
            ),
            "other",
        )
        self.extension = name.rpartition(".")[2].lower()
        self.sheets = _sheets(file_bytes) if self.extension == "xlsx" else None
        self.records, self.malformed = None, None
        self.ignored = self.kind == "other" or self.extension not in ("csv", "xlsx")
        if self.sheets and not self.ignored:
            sheet_type = "tax_class" if self.kind == "policy" else "orders"
            self.records = self.sheet(self.choose(sheet_type)[0])
            self.malformed = 0
        elif self.extension == "csv" and not self.ignored:
            with suppress(csv.Error, ValueError):
                text = io.StringIO(file_bytes.decode("utf-8-sig"), newline="")
                header, *rows = filter(None, csv.reader(text, strict=True))
                self.records = Records(
                    header, [row for row in rows if len(row) == len(header)]
                )
                self.malformed = len(rows) - len(self.records)

    def choose(self, sheet_type):
        for match_type, flags in (("exact", 0), ("any_case", re.IGNORECASE)):
            for pattern in SHEET_NAME_PATTERNS[sheet_type]:
                for name in self.sheets:
                    if re.fullmatch(pattern, name, flags):
                        return name, match_type
        return next(iter(self.sheets)), "first_sheet"

    def sheet(self, name):
        cells = self.sheets[name]
        columns = range(1, max((column for _, column in cells), default=0) + 1)
        row_numbers = sorted({1, *[row for row, _ in cells]})
        header, *rows = [
            [cells.get((r, c), (None, None))[1] for c in columns] for r in row_numbers
        ]
        return Records(header, rows, name)


def read_files(folder, kind=None):
    files = [
        ImportFile(**row)
        for row in pq.read_table(f"{folder}/import_files.parquet").to_pylist()
    ]
    return [file for file in files if kind in (None, file.kind)]


def order_lines(records):
    """Parse records into typed (date, device, SKU, description, quantity, amount, status) tuples."""
    if records is None:
        return []
    date_col = records.first_of("Txn_Date", "Timestamp", "Date")
    device_col = records.first_of("Device_Number", "Device")
    description_col = records.first_of("Product_Desc", "Description") or "absent"
    if not (date_col and device_col and {"SKU", "Net_Sales"} <= set(records.header)):
        return []
    return [
        (
            day(record[date_col]),
            record[device_col],
            record["SKU"],
            record.get(description_col),
            integer(record.get("Qty")),
            number(record["Net_Sales"]) or Decimal(0),
            record.get("Txn_Status", "PAID"),
        )
        for record in records
    ]


def read_header_targets(folder):
    targets = defaultdict(set)
    for row in pq.read_table(f"{folder}/column_map.parquet").to_pylist():
        if trim(row["raw_header"]) and trim(row["target_header"]):
            targets[trim(row["raw_header"])].add(trim(row["target_header"]))
    return dict(targets)


def policy_rows(file):
    """Return the normalized rows of a policy workbook, including duplicates."""
    if "Tax_Class" not in (file.sheets or {}):
        return []
    records = file.sheet("Tax_Class")
    if not records.first_of("Class/Category", "Class", "Category"):
        return []
    column_names = (
        "Assumed Taxability",
        "Rule Code",
        "Class Notes",
        "Tax Class Version",
    )
    headers = [
        records.first_of(name, name.replace(" ", "_")) or "absent"
        for name in column_names
    ]
    rows = []
    for record in records:
        key_parts = [trim(record.get(column)) for column in ("Class", "Category")]
        key = trim(
            record.get("Class/Category", "/".join(filter(None, key_parts)) or None)
        )
        taxability, *rest = [trim(record.get(header)) for header in headers]
        normalized_taxability = taxability and taxability.title()
        rows.append(
            (key and key.upper(), normalized_taxability, *rest, file.path, "Tax_Class")
        )
    return rows


def summarize_workbook(file):
    """Aggregate a calculator workbook into (path, jurisdiction, line count, sales, tax) rows."""
    orders, classes, machines, rates = [
        file.sheet(file.choose(sheet_type)[0]) for sheet_type in SHEET_NAME_PATTERNS
    ]
    sku_col = classes.first_of("SKU", "Class_Key")
    machine_jurisdiction_col = machines.leftmost_of(*JURISDICTION_HEADERS)
    rate_jurisdiction_col = rates.leftmost_of(*JURISDICTION_HEADERS)
    date_cols = ("Rate_Effective_From", "Rate_Effective_To")
    if not (
        all(
            [
                sku_col,
                machine_jurisdiction_col,
                rate_jurisdiction_col,
                "Device_Number" in machines.header,
            ]
        )
        and {"Class", "Assumed_Taxability"} <= set(classes.header)
        and {"Component", "Rate", *date_cols} <= set(rates.header)
    ):
        return []
    rate_rows = {
        (
            r[rate_jurisdiction_col],
            r["Component"],
            number(r["Rate"], 6),
            *[day(r[col]) for col in date_cols],
        )
        for r in rates
    }
    lines_by_jurisdiction = defaultdict(list)
    for sale_date, device, sku, _, _, amount, status in order_lines(orders):
        if (trim(status) or "").upper() not in (
            "PAID",
            "APPROVED",
            "SUCCESSFUL CHARGE",
        ):
            continue
        class_matches = {
            (c["Class"], c["Assumed_Taxability"]) for c in classes if c[sku_col] == sku
        }
        taxability = (
            (class_matches.pop()[1] or "").lower()
            if sku and len(class_matches) == 1
            else ""
        )
        is_local_only = "local" in taxability and "only" in taxability
        codes = {
            m[machine_jurisdiction_col]
            for m in machines
            if device and m["Device_Number"] == device
        } - {None}
        code = codes.pop() if len(codes) == 1 else None
        tax = Decimal(0)
        for rate_code, component, rate, start_date, end_date in rate_rows:
            is_effective = (
                all([code, sale_date, start_date, end_date])
                and start_date <= sale_date <= end_date
            )
            is_state = (trim(component) or "").lower() == "state"
            is_exempt = is_state if is_local_only else "exempt" in taxability
            if rate_code == code and is_effective and not is_exempt:
                tax += round_half_even(amount * (rate or 0), 4)
        lines_by_jurisdiction[code].append((amount, round_half_even(tax, 2)))
    return [
        (file.path, code, len(lines), *map(sum, zip(*lines, strict=True)))
        for code, lines in lines_by_jurisdiction.items()
    ]
