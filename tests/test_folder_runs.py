"""End-to-end tests from raw exports to returns and sign-offs, checking that no file is skipped."""

import os
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from levymill import layouts
from levymill.cli import main
from levymill.sinks.results import read_table
from levymill.sources import file_tree
from levymill.sources.import_folder import ORDER_FILE, list_files, read_import_folder
from levymill.sources.source_folder import SourceFolder
from levymill.sources.workbooks import unpack_workbooks, extract_workbook_cells
from tests.support.folders import (
    SAMPLE_INPUTS,
    read_csv_records,
    list_parquet_files,
    write_csv_inputs,
)
from tests.support.frames import collect_multiset, collect_by_key, make_df
from tests.support.workbooks import workbook

HEADER = "Txn_Date,Device_Number,SKU,Net_Sales\n"
HIDDEN_FOLDERS = ["2025/_late", "2025/_refs", ".sync", "a+b %41/.x/_y"]

pytestmark = pytest.mark.usefixtures("spark")


def write_file(folder, path, content, day=1):
    """Write a file and set its mtime (the received time) to the given day in January 2026."""
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = datetime(2026, 1, day, tzinfo=UTC).timestamp()
    os.utime(file, (mtime, mtime))


def coffee(amount, day="2025-10-01"):
    return f"{HEADER}{day},1001,SKU-COFFEE,{amount}\n"


@pytest.fixture
def imports(tmp_path):
    """Create an import folder containing only lookup tables, in nested reference folders."""
    folder = tmp_path / "imports"
    write_csv_inputs(folder / "_refs", tax_class=SAMPLE_INPUTS["tax_class"])
    rates = [
        [date.fromisoformat(cell) if cell.startswith("2025-") else cell for cell in row]
        for row in SAMPLE_INPUTS["jurisdiction_rates"]
    ]
    sheets = {"Machines": SAMPLE_INPUTS["machine_map"], "Rates": rates}
    write_file(folder, "2025/_refs/Lookups.xlsx", workbook(sheets))
    return folder


def test_batch_and_stream_both_read_hidden_folders_and_empty_files(
    spark, imports, tmp_path
):
    expected = {
        f"{subdir}/Order details_a.csv": coffee(n)
        for n, subdir in enumerate(HIDDEN_FOLDERS)
    }
    expected["Order details_empty.csv"] = ""
    for path, content in expected.items():
        write_file(imports, path, content)
    loaded = collect_by_key(
        read_import_folder(spark, str(imports), ORDER_FILE), "file_path", "file_bytes"
    )
    assert loaded == {path: content.encode() for path, content in expected.items()}

    assert main(["guard", "--src", str(imports), "--out", str(tmp_path / "out")]) == 0
    admitted = collect_by_key(
        read_table(spark, tmp_path / "out", "admitted"), "file_path", "byte_count"
    )
    assert admitted == {path: len(content) for path, content in expected.items()}


def test_lists_large_directory_tree_in_multiple_passes(spark, tmp_path, monkeypatch):
    paths = {f"{a}/{b}/file" for a in "abc" for b in "xyz"}
    for path in paths:
        write_file(tmp_path, path, "")
    monkeypatch.setattr(file_tree, "FOLDERS_PER_TASK", 1)
    assert (
        collect_by_key(
            list_files(spark, str(tmp_path)), "file_path", "byte_count"
        ).keys()
        == paths
    )


def test_custom_date_format_parsing_is_opt_in(spark):
    content = workbook({"A": [[date(2025, 10, 1)]]})
    files_df = make_df(
        spark, "file_path string, file_bytes binary", ("a.xlsx", content)
    )
    cell_dfs = [
        extract_workbook_cells(unpack_workbooks(files_df, enabled))
        for enabled in (False, True)
    ]
    assert [df.first().cell_value for df in cell_dfs] == ["45931", "2025-10-01"]


def test_watch_can_skip_duplicate_files(spark, imports, tmp_path):
    out = tmp_path / "out"
    args = [
        "watch",
        str(imports),
        "--src",
        str(imports),
        "--out",
        str(out),
        "--hold-back-copies",
    ]
    write_file(imports, "Order details_a.csv", coffee(100), day=1)
    write_file(imports, ".sync/Order details_b.csv", coffee(100), day=2)
    assert main([*args, "--files-per-batch", "1"]) == 0
    assert collect_by_key(
        read_table(spark, out, "run_log"), "file_path", "status", "paid_lines"
    ) == {
        "Order details_a.csv": ("archived", 1),
        ".sync/Order details_b.csv": ("held_back", 0),
    }


def test_builds_tax_return_from_weekly_exports(spark, imports, tmp_path):
    out = tmp_path / "out"
    args = ["return-from-exports", "--src", str(imports), "--out", str(out)]
    assert main(args) == 2 and not out.exists()

    late_rows = [
        HEADER.strip().split(","),
        [date(2025, 9, 30), "1001", "SKU-TWIX", "50.00"],
    ]
    write_file(
        imports, "2025/Order details_1.csv", coffee("100.00") + "too,short\n", day=1
    )
    write_file(
        imports, ".sync/Order details_1.csv", coffee("100.00") + "too,short\n", day=9
    )
    write_file(imports, "2025/Order details_2.csv", coffee("$3"), day=2)
    write_file(
        imports,
        "2025/_late/Order details_3.xlsx",
        workbook({"Orders": late_rows}),
        day=3,
    )
    write_file(
        imports, "2025/Order details_4.xlsx", "made up for the test: no workbook"
    )
    policy = {"Tax_Class": [["Class", "Assumed Taxability"], ["Candy", "Taxable"]]}
    write_file(imports, "2025/_refs/Tax_Class_x.xlsx", workbook(policy))
    write_file(
        out,
        "archive/archive_folder=2024_Q1/content=fact/part-0.parquet",
        "an earlier quarter",
    )
    existing_files = list_parquet_files(out)
    assert main(args) == 0

    q3_received_at = datetime(2026, 1, 3)
    q4_received_at = datetime(2026, 1, 2)
    return_rows = sorted(collect_multiset(read_table(spark, out, "filing_return")))
    assert return_rows == [
        (
            "2025_Q3",
            "80104",
            "local",
            1,
            50,
            0,
            50,
            Decimal("2.60"),
            0,
            1,
            q3_received_at,
        ),
        ("2025_Q3", "80104", "state", 1, 50, 50, 0, 0, 0, 1, q3_received_at),
        (
            "2025_Q4",
            "80104",
            "local",
            2,
            100,
            0,
            100,
            Decimal("5.20"),
            1,
            2,
            q4_received_at,
        ),
        (
            "2025_Q4",
            "80104",
            "state",
            2,
            100,
            0,
            100,
            Decimal("2.90"),
            1,
            2,
            q4_received_at,
        ),
    ]
    assert len(read_csv_records(out / "filing_return_csv/period=2025_Q4")) == 2
    assert [row[:2] for row in read_csv_records(out / "line_exceptions")] == [
        ["BAD_AMOUNT", "$3"]
    ]
    assert set(
        collect_multiset(read_table(spark, out, "quarantine"), "file_path", "reason")
    ) >= {
        (".sync/Order details_1.csv", "copy of 2025/Order details_1.csv"),
        ("2025/Order details_1.csv", "malformed record"),
        ("2025/Order details_4.xlsx", "damaged workbook: File is not a zip file"),
    }
    assert existing_files < list_parquet_files(out / "archive")
    assert list_parquet_files(out / "archive/archive_folder=2025_Q3/content=return")

    stored_policy_df = SourceFolder(spark, f"{out}/source")[layouts.POLICY]
    assert collect_by_key(stored_policy_df, "product_class", "assumed_taxability") == {
        "CANDY": "Taxable"
    }
    assert (
        main(["file-return", "--src", f"{out}/source", "--out", f"{tmp_path}/again"])
        == 0
    )
    rerun_rows = sorted(
        collect_multiset(read_table(spark, tmp_path / "again", "filing_return"))
    )
    assert rerun_rows == [row[:8] for row in return_rows]


def test_vendor_exports_use_latest_policy_workbooks(spark, imports, tmp_path):
    def make_policy_workbook(*rows):
        return workbook({"Tax_Class": [["Class", "Assumed Taxability"], *rows]})

    def make_entry(entry_id, name):
        values = {
            "entry_id": str(entry_id),
            "sku": name,
            "edition": "master",
            "product_class": name,
        }
        return [values.get(column) for column in layouts.CATALOG.columns]

    classes = ["Candy", "Water", "Gum"]
    write_file(
        imports,
        "_refs/Tax_Class_old.xlsx",
        make_policy_workbook(*[[name, "Exempt"] for name in classes]),
        day=1,
    )
    newer_policy = make_policy_workbook(
        ["Candy", "Taxable"], ["Gum", "Taxable"], ["gum", "Local Only"]
    )
    write_file(imports, "2025/_refs/Tax_Class_new.xlsx", newer_policy, day=2)
    entries = [
        layouts.CATALOG.columns,
        *[make_entry(*indexed_class) for indexed_class in enumerate(classes)],
    ]
    write_file(imports, "_refs/Catalog.xlsx", workbook({"Products": entries}))
    column_mapping = {
        "Machine": "device_id",
        "Day": "order_date",
        "Item": "sku",
        "Sum": "extended_price",
    }
    write_csv_inputs(
        imports / "_refs",
        column_map=[["Raw_Header", "Target_Header"], *column_mapping.items()],
        taxability_rules=[layouts.PRODUCT_RULES.columns],
        jurisdictions=[["Jurisdiction_Code", "zips"], ["80104", '["80104"]']],
    )
    sales = "".join(f"1001,2025-10-01,{name},108.10\n" for name in classes)
    write_file(
        imports,
        "_late/Device Sales Ranking Details_1.csv",
        f"Machine,Day,Item,Sum\n{sales}",
    )

    out = tmp_path / "out"
    assert main(["vendor-signoff", "--src", str(imports), "--out", str(out)]) == 1
    expected_amounts = map(Decimal, ["216.20", "108.10", "308.10", "16.20"])
    assert list(collect_multiset(read_table(spark, out, "vendor_summary"))) == [
        ("2025_Q4", "80104", 3, 2, 2, *expected_amounts, False)
    ]
    assert list(collect_multiset(read_table(spark, out, "policy_conflicts"))) == [
        ("GUM", "2025/_refs/Tax_Class_new.xlsx")
    ]
    assert collect_multiset(read_table(spark, out, "audit_fact_dq"), "reason") == {
        ("NO_POLICY",): 1
    }
    stored_policy_df = SourceFolder(spark, f"{out}/source")[layouts.POLICY]
    assert collect_by_key(
        stored_policy_df, "product_class", "assumed_taxability", "policy_source"
    ) == {
        "CANDY": ("Taxable", "2025/_refs/Tax_Class_new.xlsx"),
        "WATER": ("Exempt", "_refs/Tax_Class_old.xlsx"),
    }
