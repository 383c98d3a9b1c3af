"""Tests for the batch tax run CLI and its CSV input and output."""

import csv
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from levymill import layouts
from levymill.cli import build_parser, main
from levymill.jobs.tax_run import flat_summary_from_csv
from levymill.sinks.exports import write_csv, write_summary_csv
from levymill.sinks.results import read_table
from levymill.sources.csv_files import read_csv
from tests.support.folders import (
    SAMPLE_INPUTS,
    read_csv_records,
    read_single_csv,
    write_csv_inputs,
)
from tests.support.frames import collect_multiset, collect_by_key, make_input_df
from tests.support.work import recorded_work
from tests.support.workbooks import workbook

SAMPLE_SUMMARY = [
    ["jurisdiction_code", "line_count", "net_sales", "tax_collected"],
    ["80104", "3", "5.00", "0.28"],
    ["80124", "1", "1.00", "0.08"],
]

pytestmark = pytest.mark.usefixtures("spark")


def test_run_reports_unmapped_keys_and_is_idempotent(tmp_path):
    orders = [
        *SAMPLE_INPUTS["orders"],
        ["2025-10-03", "0009", "NEW", "New, improved", "1", "2.00"],
    ]
    source = write_csv_inputs(tmp_path / "in", **SAMPLE_INPUTS | {"orders": orders})
    params_path = tmp_path / "parameters.json"
    output_dir = tmp_path / "out"
    params_path.write_text(json.dumps({"Imports_Folder_Path": source}))

    exports = []
    for _ in range(2):
        assert (
            main(["run", "--params", str(params_path), "--out", str(output_dir)]) == 0
        )
        exports.append(
            {folder.name: read_single_csv(folder) for folder in output_dir.iterdir()}
        )
    first_run, second_run = exports
    header, *mapped_rows = SAMPLE_SUMMARY
    assert first_run == second_run
    assert first_run["sales_tax_summary"] == [
        header,
        ["", "1", "2.00", "0.00"],
        *mapped_rows,
    ]
    assert len(first_run["sales_tax_fact"]) == len(orders)
    assert first_run["unmapped_skus"][1][:2] == ["NEW", "unknown"]
    assert first_run["unmapped_devices"][1][:2] == ["0009", "unknown_device"]


def test_inputs_without_csv_fall_back_to_workbook_sheets(tmp_path):
    source = write_csv_inputs(tmp_path / "in", Q4_Orders=SAMPLE_INPUTS["orders"])
    lookups = {"Cover": [["Notes"]], "tax class": SAMPLE_INPUTS["tax_class"]}
    lookups["Machines"] = SAMPLE_INPUTS["machine_map"]
    (tmp_path / "in/Lookups.xlsx").write_bytes(workbook(lookups))
    (tmp_path / "in/Rates.XLSX").write_bytes(
        workbook({"A": SAMPLE_INPUTS["jurisdiction_rates"]})
    )
    (tmp_path / "in/A damaged one.xlsx").write_bytes(b"made up for the test")
    assert main(["run", "--src", source, "--out", str(tmp_path / "out")]) == 0
    assert read_single_csv(tmp_path / "out/sales_tax_summary") == SAMPLE_SUMMARY


def test_run_accepts_single_workbook_as_source(tmp_path):
    (tmp_path / "All inputs.xlsx").write_bytes(workbook(SAMPLE_INPUTS))
    args = [
        "run",
        "--src",
        str(tmp_path / "All inputs.xlsx"),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(args) == 0
    assert read_single_csv(tmp_path / "out/sales_tax_summary") == SAMPLE_SUMMARY


def test_run_fails_on_missing_inputs_before_writing(tmp_path, capsys):
    source = write_csv_inputs(
        tmp_path / "in", orders=SAMPLE_INPUTS["orders"], tax_class=[["SKU"]]
    )
    assert main(["run", "--src", source, "--out", str(tmp_path / "out")]) == 2
    assert capsys.readouterr().err.splitlines() == [
        "sku_tax_class lacks required columns: product_class, assumed_taxability",
        "missing input: machine_map",
        "missing input: jurisdiction_rates",
    ]
    assert not (tmp_path / "out").exists()


def run_exports(source, output_dir, *options):
    assert main(["run", "--src", str(source), "--out", str(output_dir), *options]) == 0
    return {folder.name: read_csv_records(folder) for folder in output_dir.iterdir()}


@pytest.mark.parametrize(
    "names", [("orders.csv", "Q3_orders.csv"), ("Q3.xlsx", "Q4.xlsx")]
)
def test_run_unions_multiple_files_for_same_input(tmp_path, names):
    lookups = dict(SAMPLE_INPUTS)
    orders = lookups.pop("orders")
    source = write_csv_inputs(tmp_path / "in", **lookups)
    for name, rows in zip(names, (orders, [row[::-1] for row in orders]), strict=True):
        if name.endswith(".csv"):
            write_csv_inputs(tmp_path / "in", **{name.removesuffix(".csv"): rows})
        else:
            (tmp_path / "in" / name).write_bytes(workbook({"Orders": rows}))
    summary = run_exports(source, tmp_path / "out")["sales_tax_summary"]
    assert summary == [["80104", "6", "10.00", "0.56"], ["80124", "2", "2.00", "0.16"]]


def test_run_fails_when_input_is_both_table_and_raw_export(tmp_path, capsys):
    source = write_csv_inputs(tmp_path / "in", **SAMPLE_INPUTS)
    write_csv_inputs(
        tmp_path / "in/late", **{"Order details_1": SAMPLE_INPUTS["orders"]}
    )
    assert main(["run", "--src", source, "--out", str(tmp_path / "out")]) == 2
    assert "both as a table and as raw exports" in capsys.readouterr().err


def test_reads_workbook_dates_regardless_of_format(tmp_path):
    def parse_dates(rows):
        return [
            [date.fromisoformat(v) if v.startswith("2025-") else v for v in row]
            for row in rows
        ]

    sheets = {name: parse_dates(rows) for name, rows in SAMPLE_INPUTS.items()}
    (tmp_path / "Inputs.xlsx").write_bytes(workbook(sheets))
    exports = run_exports(tmp_path / "Inputs.xlsx", tmp_path / "out")
    assert (exports["sales_tax_summary"], exports["line_exceptions"]) == (
        SAMPLE_SUMMARY[1:],
        [],
    )


@pytest.mark.parametrize("options", [(), ("--splittable-csv",)])
def test_run_reports_malformed_records_and_invalid_values(tmp_path, capsys, options):
    # Synthetic data: an unquoted comma, a truncated record, and three lines with an invalid value.
    invalid_rows = [
        ["2025-10-02", "1003", "SKU-COFFEE", "Coffee", " large", "1", "25.00"],
        ["2025-10-02", "1003"],
        ["soon", "1003", "SKU-COFFEE", "Hot Coffee", "1", "0.00"],
        ["2025-10-02", "1003", "SKU-COFFEE", "Hot Coffee", "1", "$2.50"],
        ["2026-01-01", "1003", "SKU-COFFEE", "Hot Coffee", "1", "0.00"],
    ]
    inputs = SAMPLE_INPUTS | {"orders": SAMPLE_INPUTS["orders"] + invalid_rows}
    source = write_csv_inputs(tmp_path / "in", **inputs)
    exports = run_exports(source, tmp_path / "out", *options)
    assert [row[2:] for row in exports["sales_tax_summary"] if row[0]] == [
        row[2:] for row in SAMPLE_SUMMARY[1:]
    ]
    assert exports["quarantine"] == [
        ["orders.csv", "malformed record", ",".join(record)]
        for record in sorted(invalid_rows[:2])
    ]
    assert [
        row[:2] for row in exports["line_exceptions"] if row[0] != "NO_JURISDICTION"
    ] == [
        ["BAD_AMOUNT", "$2.50"],
        ["BAD_DATE", "soon"],
        ["NO_RATE", "80104"],
    ]
    assert main(["--src", source, *options]) == 2
    assert "orders.csv: malformed record" in capsys.readouterr().err


def test_only_fact_and_summary_scan_all_taxed_lines(spark, tmp_path):
    header, *lines = SAMPLE_INPUTS["orders"]
    lines = [*lines * 500, ["2025-10-03", "0009", "NEW", "New", "1", "2.00"]]
    source = write_csv_inputs(
        tmp_path / "in", **SAMPLE_INPUTS | {"orders": [header, *lines]}
    )
    with recorded_work(spark) as metrics:
        exports = run_exports(source, tmp_path / "out")
    assert len(exports["sales_tax_fact"]) == len(lines)
    assert [row[0] for row in exports["line_exceptions"]] == [
        "NO_CLASS",
        "NO_JURISDICTION",
    ]
    assert (
        metrics.rows_read // len(lines) == 3
    ), "the orders once, and the taxed lines twice"


def test_reports_include_null_keys_and_duplicate_lines(tmp_path):
    # Synthetic data: a duplicated line with no device or SKU, and a SKU with conflicting classes.
    null_key_rows = [["2025-10-03", "", "", "", "1", "2.00"]] * 2
    inputs = SAMPLE_INPUTS | {
        "orders": SAMPLE_INPUTS["orders"] + null_key_rows,
        "tax_class": [*SAMPLE_INPUTS["tax_class"], ["SKU-WATER", "Candy", "Taxable"]],
    }
    exports = run_exports(write_csv_inputs(tmp_path / "in", **inputs), tmp_path / "out")
    assert len(exports["sales_tax_fact"]) == 6
    assert [row[:4] for row in exports["unmapped_skus"]] == [
        ["", "unknown", "2", "4.00"],
        ["SKU-WATER", "conflict", "1", "1.00"],
    ]
    assert [row[:4] for row in exports["unmapped_devices"]] == [
        ["", "unknown_device", "2", "4.00"]
    ]
    reasons = [row[0] for row in exports["line_exceptions"]]
    assert reasons == ["NO_CLASS"] * 3 + ["NO_JURISDICTION"] * 2


@pytest.mark.parametrize("line_count", [0, 4])
def test_clean_run_exports_header_only_exception_reports(tmp_path, line_count):
    inputs = SAMPLE_INPUTS | {"orders": SAMPLE_INPUTS["orders"][: line_count + 1]}
    run_exports(write_csv_inputs(tmp_path / "in", **inputs), tmp_path / "out")
    assert len(read_single_csv(tmp_path / "out/sales_tax_fact")) == line_count + 1
    for report in (
        "unmapped_skus",
        "unmapped_devices",
        "line_exceptions",
        "quarantine",
    ):
        assert len(read_single_csv(tmp_path / "out" / report)) == 1


def test_splittable_csv_is_read_into_multiple_partitions(spark, tmp_path, configure):
    header, *lines = SAMPLE_INPUTS["orders"]
    path = write_csv_inputs(tmp_path, orders=[header, *lines * 500]) + "/orders.csv"
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    unsplit_df, split_df = (
        read_csv(spark, layouts.ORDERS, path, splittable=s) for s in (False, True)
    )
    assert split_df.rdd.getNumPartitions() > 4 and collect_multiset(
        split_df
    ) == collect_multiset(unsplit_df)


def test_default_command_prints_all_jurisdictions_from_four_inputs(tmp_path, capsys):
    codes = [f"J{i:03d}" for i in range(350)]
    rows = {
        "orders": [
            ["2025-10-01", code, "SKU-COFFEE", "Hot Coffee", "1", "1.00"]
            for code in codes
        ],
        "machine_map": [[code, code, ""] for code in codes],
    }
    inputs = SAMPLE_INPUTS | {
        name: [SAMPLE_INPUTS[name][0], *rows[name]] for name in rows
    }
    assert main(["--src", write_csv_inputs(tmp_path, **inputs)]) == 0
    assert re.findall(r"J\d{3}", capsys.readouterr().out) == codes


def test_builds_policy_map_from_single_workbook(spark, tmp_path):
    sheet = [
        ["Class", "Category", " Assumed Taxability"],
        [" candy", "flour", "local ONLY"],
    ]
    (tmp_path / "Policy.xlsx").write_bytes(workbook({"Tax_Class": sheet}))
    assert (
        main(["policy-map", "--src", f"{tmp_path}/Policy.xlsx", "--out", str(tmp_path)])
        == 0
    )
    assert list(collect_multiset(read_table(spark, tmp_path, "taxability_map"))) == [
        ("CANDY/FLOUR", "Local Only", None, None, None, "Policy.xlsx", "Tax_Class")
    ]


def test_src_option_is_accepted_before_or_after_subcommand():
    for args in (["--src", "in"], ["--src", "in", "owed"], ["owed", "--src", "in"]):
        assert build_parser().parse_args(args).src == "in"


def test_rejects_rate_given_as_percentage(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "restate",
                "--out",
                "out",
                "80104",
                "RTD",
                "2.9",
                "2025-01-01",
                "2025-02-01",
            ]
        )
    assert "a rate is a fraction" in capsys.readouterr().err


def test_default_command_prints_tax_owed(small_dir, capsys):
    assert main(["--src", small_dir]) == 0
    assert "tax_due" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "companions"),
    [
        ("local_date_filter", ["undated_rows"]),
        ("fact_components", ["unmapped_devices", "unmapped_skus"]),
    ],
)
def test_named_query_writes_result_and_side_outputs(
    small_dir, tmp_path, name, companions
):
    assert main(["query", name, "--src", small_dir, "--out", str(tmp_path)]) == 0
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "result",
        *companions,
    ]


def test_flat_summary_ignores_row_and_column_order(spark, tmp_path):
    header = ["Timestamp", "Device", "SKU", "Description", "Qty", "Net_Sales"]
    inputs = SAMPLE_INPUTS | {"orders": [header, *SAMPLE_INPUTS["orders"][1:]]}
    reversed_inputs = {
        name: [row[::-1] for row in rows[:1] + rows[:0:-1]]
        for name, rows in inputs.items()
    }
    folder = write_csv_inputs(tmp_path, **reversed_inputs)
    summary_df = flat_summary_from_csv(
        spark, *[f"{folder}/{name}.csv" for name in inputs]
    )
    assert collect_by_key(summary_df, "jurisdiction_code", "tax_collected") == {
        "80104": Decimal("0.28"),
        "80124": Decimal("0.08"),
    }


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic data: values that a CSV writer or reader might corrupt.
    texts = [
        None,
        "",
        " ",
        " 007\t",
        'a "b", c',
        '"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    texts += ["#note", "Piña 🍫\u00a0", "null", "x" * 20_000]
    rows = [
        {
            "line_id": i,
            "sku": text,
            "source_file": text,
            "received_at": datetime(2025, 3, 9, 2, 30),
        }
        for i, text in enumerate(texts)
    ]
    orders_df = make_input_df(spark, layouts.ORDERS, *rows, {})
    path = write_csv(orders_df, str(tmp_path), "orders")
    assert collect_multiset(read_csv(spark, layouts.ORDERS, path)) == collect_multiset(
        orders_df
    )


def test_export_splits_large_partition_but_writes_summary_as_single_file(
    spark, tmp_path
):
    df = spark.range(300_000, numPartitions=1).withColumn("note", F.lit('a\n"b"'))
    expected = [[str(i), 'a\n"b"'] for i in range(300_000)]
    write_csv(df, str(tmp_path), "fact")
    first, second = sorted((tmp_path / "fact").glob("*.csv"))
    for part_file, records in (
        (first, expected[:250_000]),
        (second, expected[250_000:]),
    ):
        with part_file.open(newline="") as csv_file:
            assert list(csv.reader(csv_file)) == [["id", "note"], *records]
    write_summary_csv(df, str(tmp_path), "summary", ["id"])
    assert read_single_csv(tmp_path / "summary") == [["id", "note"], *expected]


def test_read_csv_resolves_headers_per_file_and_adds_source_file(spark, tmp_path):
    rows = [["Date", "Device", "SKU", "Net_Sales"], ["1/2/2025", "007", "A", "1"]]
    folder = write_csv_inputs(
        tmp_path, **{"a+b c": rows, "turned": [row[::-1] for row in rows]}
    )
    orders_df = read_csv(
        spark, layouts.ORDERS, f"{folder}/a+b c.csv", f"{folder}/turned.csv"
    )
    devices = collect_by_key(orders_df, "source_file", "device_number")
    assert devices == {"a+b c.csv": "007", "turned.csv": "007"}
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, layouts.ORDERS, folder).collect()
