"""Compare the import jobs with a pure-Python reference implementation on the same files."""

import csv
import io
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from levymill import layouts
from levymill.errors import InputError
from levymill.jobs import loads
from levymill.queries import imports, sheet_steps
from levymill.sinks.results import read_table
from levymill.sources.import_folder import read_import_folder
from levymill.sources.imports import parse_data_pages
from levymill.sources.tables import Tables
from tests.support import by_hand
from tests.support.awkward import write_edge_case_tables
from tests.support.folders import write_import_files
from tests.support.frames import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    make_df,
)


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(Path(medium_dir), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def files(data_dir):
    return by_hand.read_files(data_dir)


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return write_import_files(
        files, tmp_path_factory.mktemp("imports") / "Quarterly Orders+"
    )


def readable(files, kind):
    return [file for file in files if file.kind == kind and file.records is not None]


def policy_rows(files):
    return [
        row for file in readable(files, "policy") for row in by_hand.policy_rows(file)
    ]


def read_stored_rows(spark, output_dir, table_name):
    return list(collect_multiset(read_table(spark, output_dir, table_name)).elements())


def test_read_import_folder_returns_all_files(spark, files, folder):
    expected = [(f.path, f.received_at, f.content) for f in files]
    assert_same_rows(collect_multiset(read_import_folder(spark, folder)), expected)


def test_missing_folder_raises_and_empty_folder_loads_no_rows(spark, tmp_path):
    with pytest.raises(InputError, match="missing folder"):
        loads.load_orders(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    (tmp_path / "empty").mkdir()
    assert loads.load_orders(
        spark, str(tmp_path / "empty"), str(tmp_path / "out")
    ).isEmpty()


def test_csv_parser_round_trips_stdlib_writer_output(spark):
    rng = random.Random(6)
    csv_files = []
    expected = {}
    for file_index in range(300):
        num_columns = rng.randint(1, 4)
        records = [
            [
                "".join(rng.choices('a ,"\r\n\\é🍫', k=rng.randint(0, 4)))
                for _ in range(num_columns)
            ]
            for _ in range(rng.randint(0, 4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows([["h"] * num_columns, *records])
        csv_files.append((f"{file_index}.csv", buffer.getvalue().encode()))
        expected[f"{file_index}.csv"] = records
    pages_df = parse_data_pages(
        make_df(spark, "file_path string, file_bytes binary", *csv_files)
    )
    assert {page.file_path: page.records for page in pages_df.collect()} == expected


def test_large_quoted_cell_is_not_truncated(spark):
    cell = 'say "hi",\n' * 200_000
    content = 'note\n"{}"\n'.format(cell.replace('"', '""')).encode()
    pages_df = parse_data_pages(
        make_df(spark, "file_path string, file_bytes binary", ("a.csv", content))
    )
    assert pages_df.first().records == [[cell]]


def test_manifest_lists_every_file(spark, data_dir, files):
    def build_expected_row(file):
        if file.records is None:
            status = "ignored" if file.ignored else "unreadable"
            return file.path, file.kind, status, len(file.content), None, None
        counts = len(file.content), len(file.records), file.malformed
        return file.path, file.kind, "readable", *counts

    assert_same_rows(
        collect_multiset(imports.import_manifest(spark, data_dir)),
        map(build_expected_row, files),
    )


def test_scan_returns_all_cells_and_reports_damaged_workbooks(
    spark, data_dir, files, tmp_path
):
    expected = [
        (file.path, sheet_no, sheet_name, *position, *cell)
        for file in files
        for sheet_no, (sheet_name, cells) in enumerate(
            (file.sheets or {}).items(), start=1
        )
        for position, cell in cells.items()
    ]
    actual = collect_multiset(imports.workbook_scan(spark, data_dir, str(tmp_path)))
    assert_same_rows(actual, expected)
    assert (
        "odd/cells.xlsx",
        2,
        " a&b ",
        5,
        2,
        "datetime",
        "2025-10-02 00:00:00",
    ) in actual
    damaged_paths = [
        file.path for file in files if file.extension == "xlsx" and not file.sheets
    ]
    assert_same_rows(
        [path for path, _ in read_stored_rows(spark, tmp_path, "damaged_workbooks")],
        damaged_paths,
    )


def test_sheets_are_selected_by_exact_name_then_case_insensitive_then_position(
    spark, data_dir, files
):
    expected = [
        (file.path, role, *file.choose(role))
        for file in files
        for role in by_hand.SHEET_NAME_PATTERNS
        if file.sheets
    ]
    assert_same_rows(
        collect_multiset(imports.workbook_sheet_select(spark, data_dir)), expected
    )


def test_load_orders_uses_per_file_headers_and_quarantines_invalid_input(
    spark, data_dir, files, folder, tmp_path
):
    expected = [
        (file.path, file.records.name, *line)
        for file in readable(files, "orders")
        for line in by_hand.order_lines(file.records)
    ]
    assert_same_rows(
        collect_multiset(loads.load_orders(spark, folder, str(tmp_path))), expected
    )
    counts_by_sheet = Counter(line[:2] for line in expected)
    lineage = collect_multiset(sheet_steps.source_lineage(spark, data_dir))
    assert_same_rows(
        lineage, [(*sheet, count) for sheet, count in counts_by_sheet.items()]
    )

    quarantined = read_stored_rows(spark, tmp_path, "order_quarantine")
    assert {
        ("odd/Order details_cut off.csv", "broken quoting", None),
        ("odd/Order details_wide.csv", "not UTF-8", None),
        ("odd/Order details_empty.csv", "no header", None),
        ("odd/Order details_quotes.CSV", "malformed record", "1,2"),
    } <= set(quarantined)
    reasons_by_path = {path: reason for path, reason, _ in quarantined}
    assert reasons_by_path["odd/Order details_lower case.csv"].startswith(
        "missing columns: Txn_Date"
    )
    assert reasons_by_path["odd/Order details_bad sheet.xlsx"].startswith(
        "damaged workbook"
    )
    malformed_count = sum(file.malformed for file in readable(files, "orders"))
    assert sum(record is not None for _, _, record in quarantined) == malformed_count


def test_load_device_exports_applies_column_map(
    spark, data_dir, files, folder, tmp_path
):
    def parse_iso_date(text):
        parsed = by_hand.parse_datetime(text, r"(\d{4}-\d\d-\d\d)\Z", "%Y-%m-%d")
        return parsed and parsed.date()

    def parse_timestamp(text):
        return by_hand.parse_datetime(
            text, r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\Z", "%Y-%m-%d %H:%M:%S"
        )

    amount_columns = ("unit_price", "extended_price", "discount", "tax_collected")
    parsers = {
        "sold_at": parse_timestamp,
        "order_date": parse_iso_date,
        "qty": by_hand.integer,
    }
    parsers |= dict.fromkeys(amount_columns, by_hand.number)
    header_targets = by_hand.read_header_targets(data_dir)
    expected = []
    for file in readable(files, "device_export"):
        for record in file.records:
            row = [file.path, file.records.name]
            for field in layouts.VENDOR_FIELDS:
                cells = (
                    record[header]
                    for header in record
                    if header_targets.get(header) == {field.name}
                )
                row.append(
                    parsers.get(field.name, lambda text: text)(next(cells, None))
                )
            expected.append(tuple(row))

    column_map_df = Tables.from_parquet(spark, data_dir)[layouts.COLUMN_MAP]
    loaded_df = loads.load_device_exports(spark, folder, column_map_df, str(tmp_path))
    assert_same_rows(collect_multiset(loaded_df), expected)
    assert_same_rows(
        collect_multiset(sheet_steps.column_map_rename(spark, data_dir)), expected
    )
    assert set(read_stored_rows(spark, tmp_path, "column_map_issues")) == {
        ("Amount", "extended_price", "CONFLICT"),
        ("Amount", "unit_price", "CONFLICT"),
        ("Payment", None, "BLANK"),
        ("", "sku", "BLANK"),
        (None, None, "BLANK"),
        ("Unsent", "extra", "UNKNOWN_TARGET"),
    }


def test_header_drift_counts_each_file_once(spark, data_dir, files):
    header_targets = by_hand.read_header_targets(data_dir)
    received_times = defaultdict(list)
    for file in readable(files, "device_export"):
        missing_targets = set().union(*header_targets.values())
        for header in filter(None, set(file.records.header)):
            candidates = sorted(header_targets.get(header, []))
            finding = ["unmapped", "mapped", "ambiguous"][min(len(candidates), 2)]
            target = candidates[0] if finding == "mapped" else None
            received_times[finding, header, target].append(file.received_at)
            missing_targets.discard(target)
        for target in missing_targets:
            received_times["missing", target, None].append(file.received_at)
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in received_times.items()
    ]
    assert_same_rows(
        collect_multiset(imports.header_drift_report(spark, data_dir)), expected
    )


def test_policy_workbooks_load_from_refs_folder(spark, files, folder, tmp_path):
    loaded_df = loads.load_policy_workbooks(spark, folder, str(tmp_path))
    assert_same_rows(collect_multiset(loaded_df), set(policy_rows(files)))
    assert {
        ("_refs/Tax_Class_no key.xlsx", "no class or category column", None),
        ("_refs/Tax_Class_no sheet.xlsx", "no Tax_Class sheet", None),
    } <= set(read_stored_rows(spark, tmp_path, "policy_errors"))


def test_policy_sheet_steps_return_expected_intermediate_results(
    spark, data_dir, files
):
    rows = policy_rows(files)
    workbook_path = "_refs/Tax_Class_both.xlsx"
    assert (workbook_path, 1, "Class/Category") in collect_multiset(
        sheet_steps.trim_headers(spark, data_dir)
    )
    raw_rows = collect_multiset(sheet_steps.column_fallback(spark, data_dir))
    assert raw_rows.total() == len(rows)
    assert (workbook_path, "LOCAL-only", None, None, None) in raw_rows
    assert_same_rows(
        collect_multiset(sheet_steps.policy_projection(spark, data_dir)), rows
    )
    rows_with_counts = [(*row, count) for row, count in Counter(rows).items()]
    assert_same_rows(
        collect_multiset(sheet_steps.distinct_policy(spark, data_dir)), rows_with_counts
    )
    sorted_rows = sorted(
        set(rows), key=lambda row: [(v is not None, v or "") for v in row]
    )
    assert [
        tuple(row) for row in sheet_steps.sort_policy(spark, data_dir).collect()
    ] == sorted_rows


def test_workbook_tax_run_isolates_lookups_per_workbook(
    spark, data_dir, files, tmp_path
):
    calculator_files = readable(files, "calculator")
    expected = [
        row for file in calculator_files for row in by_hand.summarize_workbook(file)
    ]
    assert_same_rows(
        collect_multiset(imports.workbook_tax_run(spark, data_dir, str(tmp_path))),
        expected,
    )

    skipped_df = spark.read.csv(str(tmp_path / "skipped_workbooks"), header=True)
    reason = collect_by_key(skipped_df, "file_path", "problem")[
        "odd/Calculator_no class.xlsx"
    ]
    assert reason == "tax_class lacks columns: Assumed_Taxability"
    devices = collect_multiset(sheet_steps.jurisdiction_alias(spark, data_dir))
    assert ("odd/Calculator_low.xlsx", "7", "J") in devices
