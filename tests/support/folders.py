"""Helpers for writing test input files and reading job output."""

import csv
import os
from datetime import UTC
from pathlib import Path

# Four sample sales in the two sentinel jurisdictions (one local-only, one exempt and two fully
# taxable), along with the lookup tables they need.
SAMPLE_INPUTS = {
    "orders": [
        ["Txn_Date", "Device_Number", "SKU", "Product_Desc", "Qty", "Net_Sales"],
        ["2025-10-01", "1001", "SKU-TWIX", "Twix Bar", "1", "1.50"],
        ["2025-10-01", "1002", "SKU-SKITTLES", "Skittles Bag", "1", "1.00"],
        ["2025-10-02", "1001", "SKU-WATER", "Bottled Water", "1", "1.00"],
        ["2025-10-02", "1003", "SKU-COFFEE", "Hot Coffee", "1", "2.50"],
    ],
    "tax_class": [
        ["SKU", "Class", "Assumed_Taxability"],
        ["SKU-TWIX", "Chocolate", "Local Only"],
        ["SKU-SKITTLES", "Candy", "Taxable"],
        ["SKU-WATER", "Beverage", "Exempt"],
        ["SKU-COFFEE", "Beverage", "Taxable"],
    ],
    "machine_map": [
        ["Device_Number", "Jurisdiction_Code", "ZIP"],
        ["1001", "80104", "80104"],
        ["1002", "80124", "80124"],
        ["1003", "80104", "80104"],
    ],
    "jurisdiction_rates": [
        [
            "Jurisdiction_Code",
            "Component",
            "Rate",
            "Rate_Effective_From",
            "Rate_Effective_To",
        ],
        ["80104", "State", "0.029", "2025-01-01", "2025-12-31"],
        ["80104", "Local", "0.052", "2025-01-01", "2025-12-31"],
        ["80124", "State", "0.029", "2025-01-01", "2025-12-31"],
        ["80124", "Local", "0.046", "2025-01-01", "2025-12-31"],
    ],
}


def write_csv_inputs(folder, **inputs):
    """Write ``<name>.csv`` for each list of rows and return the folder path as a string."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in inputs.items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
    return str(folder)


def read_single_csv(folder):
    """Return the rows of the CSV file in a folder, failing unless there is exactly one file."""
    (path,) = Path(folder).glob("*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_csv_records(folder):
    """Return the sorted records of all CSV part files in a folder, excluding headers."""
    records = []
    for path in Path(folder).glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return sorted(records)


def write_import_files(files, folder):
    """Write import files with mtime set to ``received_at`` and return the folder path as a string."""
    for file in files:
        path = folder / file.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
        received_timestamp = file.received_at.replace(tzinfo=UTC).timestamp()
        os.utime(path, (received_timestamp, received_timestamp))
    return str(folder)


def list_parquet_files(folder):
    """Return the paths of all Parquet part files under a folder, searching recursively."""
    return set(Path(folder).rglob("part-*.parquet"))
