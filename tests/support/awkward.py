"""Synthetic edge-case rows to append to the sample tables.

Values are sampled at random from short lists to produce duplicate keys, overlapping and adjacent
date ranges, and combinations of every kind of invalid value.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.workbooks import workbook

SKUS = [*[f"S{n}" for n in range(40)], "s1", " S1", "", " ", None]
DEVICES = [*[f"0{n}" for n in range(30)], "1", "01 ", "", None]
CODES = [
    "80104",
    "80124",
    "J1",
    "J1",
    "J2",
    "J2",
    "J3",
    "J4",
    "nowhere",
    "",
    None,
    None,
]
ZIPS = ["Z1", "Z2", "Z3", "Z4", "Z9", None]
CLASSES = [
    "Candy",
    " candy\u00a0",
    "Hygiene",
    "Water",
    "Snack",
    "Café",
    "Coffee",
    "\t",
    "",
    None,
]
CATEGORIES = ["Hot", "still ", "Diapers", " ", None, None]
TAXABILITIES = [
    "Taxable",
    "Local Only",
    "ONLY local",
    "LOCAL-only",
    "Exempt",
    "Non-Exempt",
]
TAXABILITIES += [" taxable\n", "éXEMPT l'été", "", None]
COMPONENTS = [
    "State",
    " state",
    "County",
    "CITY",
    "City",
    "RTD",
    "Special",
    "Lodging",
    "other",
]
COMPONENTS += ["unnamed", "Äußere", " ", None]
TERMS = [
    "wheat flour",
    " Flourless ",
    "Supplement Facts\t",
    "served hot",
    "purée",
    "salt",
]
TERMS += ["", None]
DESCRIPTIONS = [
    "Piña Bar",
    "pina  bar",
    "PIÑA\u00a0BARS",
    "ia Bar",
    'say "hi",\r\nthere',
    "🍫 Bar",
]
DESCRIPTIONS += ["Bar", "B", "Cola 12oz", "xCola 2oz", "n/a", " \n", "", None]
GTINS = [
    *[f"400000000{n:03d}" for n in range(25)],
    "00400000000008",
    " 12345670 ",
    "00000000",
]
GTINS += ["1234567", "123456789012345", "١٢٣٤٥٦٧٨", "n/a", "", None, None, None]
DAYS = [date(2025, 9, 27) + timedelta(n) for n in range(8)]
DAYS += [date(2024, 10, 1), date(2025, 2, 15), date(2025, 8, 31), date(2025, 12, 31)]
BAD_DATES = [
    "2025-02-30",
    "13/1/2025",
    "2025-1-5",
    "2025-10-01x",
    "10/1/25",
    "2025",
    "45300",
    "",
]
BAD_DATES += [
    "2025-10-01\t10:00",
    "0000-01-01",
    "２０２５-10-01",
    "02/29/2024",
    "2/29/2025",
    None,
]
AMOUNTS = ["1.00", "-1.00", "0.44", "2.5", "3", "1.005", "1.015", "-1.025"]
AMOUNTS += ["1.00500000000000000001"]
AMOUNTS += [
    "+.5",
    "7.",
    " 1.25\u00a0",
    "000000000002.50",
    "250.00",
    "0",
    "-0.004",
    "999999999.995",
]
AMOUNTS += [
    "1000000000",
    "$1.50",
    "1,50",
    "1e2",
    "NaN",
    ".",
    "-",
    "1.2.3",
    "١",
    "",
    None,
]
AMOUNTS += ["($1,234.50)", "(-1.00)", "1,2345"]
STATUSES = ["PAID"] * 6 + [
    "approved",
    " Successful Charge\t",
    "SUCCESSFUL  CHARGE",
    "",
    None,
]
RATES = [
    "0.029",
    "0.034",
    "0.065",
    "0.010000",
    "0.003125",
    "0",
    "-0.01",
    "-0.2",
    "2.9",
    None,
]
PRICES = ["1.50", "1.08", "2.16", "-1.50", "0.00", "0.25", "100.01", None]

ORDER_HEADER = "Txn_Date,Device_Number,SKU,Product_Desc,Qty,Net_Sales,Txn_Status"
ORDER_RECORD = "2025-10-01,00100000,VN00-00001,Cola,1,2.00,PAID"
ORDER_SHEET = [
    ["Date", "Device", "SKU", "Net_Sales"],
    ["10/1/2025", "7", "A", "10.00"],
    [],
    ["x"],
]
POLICY_HEADER = [
    " Class/Category ",
    "Category",
    "Rule Code",
    "Rule_Code",
    "Assumed_Taxability",
]
RATE_HEADER = [
    "Jurisdiction Code",
    "Component",
    "Rate",
    "Rate_Effective_From",
    "Rate_Effective_To",
]


def _make_calculator_workbook(rate, **sheet_overrides):
    return workbook(
        {
            "ORDERS": ORDER_SHEET,
            "TaxClass": [
                ["Class_Key", "Class", "Assumed_Taxability"],
                ["A", "Gum", "Taxable"],
            ],
            "Machines": [
                ["Jurisdiction", "Device_Number", "Jurisdiction_Code"],
                ["J", "7", "K"],
            ],
            "Rates": [
                RATE_HEADER,
                *[["J", "State", rate, "1/1/2025", "2025-12-31T00"]] * 2,
            ],
        }
        | sheet_overrides
    )


def make_edge_case_files():
    """Return the contents of malformed and edge-case import files, keyed by path."""
    orders_csv = f"{ORDER_HEADER}\n{ORDER_RECORD}\n"
    cells_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AB2" t="b"><v>0</v></c></row>'
        '<row r="5"><c r="A5" s="1"><v>45931.99</v></c><c r="B5" s="2"><v>45931.9999999</v></c>'
        '<c r="C5" t="e"><v>#N/A</v></c><c r="D5" t="str"><f>A1</f><v> x </v></c>'
        '<c r="E5"><v>1.10</v></c><c r="F5" s="1"/><c r="G5" t="s"><v>1</v></c></row>'
    )
    shared_strings_xml = (
        "<si><r><t>Caf</t></r><r><t>é &amp; co </t></r></si><si><t></t></si>"
    )
    return {
        "odd/Order details_quotes.CSV": (
            f'\ufeff\r\n{ORDER_HEADER}\r\n\r\n2025-10-01,01," S1","a ""b"",\r\n\r\nc",+2,1.005,\r\n'
            '""\r\n,,,,,,\r\n1,2\r\n1,2,3,4,5,6,7,8\r\n"","","","""",1.0,"",paid'
        ).encode(),
        "odd/Order details_repeated header.csv": (
            b"Date, SKU ,SKU,Device,Net_Sales,Timestamp\n1/2/2025,left,right,00100000,3,\n"
        ),
        "odd/Order details_long.csv": (
            orders_csv + f"{ORDER_RECORD}\n" * 4500
        ).encode(),
        "odd/100% a+b/Order details_plain.csv": orders_csv.encode(),
        "_refs/Order details_copy.csv": orders_csv.encode(),
        "odd/Order details_header only.csv": ORDER_HEADER.encode(),
        "odd/Order details_lower case.csv": orders_csv.lower().encode(),
        "odd/Order details_cut off.csv": f'{orders_csv}2025-10-01,1,"S'.encode(),
        "odd/Order details_after quote.csv": f'{orders_csv}"a"b,1,1,1,1,1,1\n'.encode(),
        "odd/Order details_latin.csv": f"{orders_csv}é".encode("latin-1"),
        "odd/Order details_wide.csv": orders_csv.encode("utf-16"),
        "odd/Order details_empty.csv": b"",
        "odd/Order details_blank lines.csv": b"\xef\xbb\xbf\n\r\n",
        "odd/Order details_notes.txt": orders_csv.encode(),
        "odd/Order details_tabs.XLSX": workbook(
            {"Cover": [], "order details_1": ORDER_SHEET}
        ),
        "odd/Order details_long.xlsx": workbook(
            {"Data": ORDER_SHEET + ORDER_SHEET[1:2] * 2500}
        ),
        "odd/Order details_cut off.xlsx": workbook({"Orders": ORDER_SHEET})[:400],
        "odd/Order details_bad sheet.xlsx": workbook(
            {"Orders": ORDER_SHEET, "Later": "<row>"}
        ),
        "odd/cells.xlsx": workbook(
            {"Empty": [], " a&b ": cells_xml, "rates": [], "RATES": []},
            shared_strings_xml,
        ),
        "odd/Device Sales Ranking Details_odd.csv": (
            "Units,Quantity, Site ,,Amount,Timestamp,Order Date,Discount,SKU,SKU\n"
            " -3 ,9, x ,y,1,2025-10-01 03:00:00 ,2025-10-01,0.125,a,b\n"
            "99999999999,,,,,2025-10-01T03:00:00,2025-10-01 00:00:00,$1,,b\n"
            "1.0,,,,,2025-10-01 25:00:00,10/1/2025,,,\n"
        ).encode(),
        "odd/Calculator_low.xlsx": _make_calculator_workbook("0.0125005"),
        "odd/Calculator_high.xlsx": _make_calculator_workbook("0.5"),
        "odd/Calculator_dated.xlsx": _make_calculator_workbook(
            "0.5",
            Machines=[
                ["Device_Number", "Jurisdiction", "Effective_To"],
                ["7", "J", "2020-01-01"],
            ],
        ),
        "odd/Calculator_no rates.xlsx": _make_calculator_workbook(
            "0.5", Rates=[RATE_HEADER]
        ),
        "odd/Calculator_no class.xlsx": _make_calculator_workbook(
            "0.5", TaxClass=[["SKU", "Class"]]
        ),
        "_refs/Tax_Class_both.xlsx": workbook(
            {
                "Tax_Class": [
                    POLICY_HEADER,
                    [" candy / bar ", "x", None, "ignored", "LOCAL-only"],
                    [" ", None, " R1 "],
                    [None, None, " R1 "],
                ]
            }
        ),
        "_refs/Tax_Class_category.xlsx": workbook(
            {"Tax_Class": [["Category"], ["hot"], ["hot "]]}
        ),
        "_refs/Tax_Class_no key.xlsx": workbook({"Tax_Class": [["Rule Code"], ["R1"]]}),
        "_refs/Tax_Class_no sheet.xlsx": workbook({"tax_class": [["Class"], ["Gum"]]}),
    }


def make_edge_case_rows(seed):
    """Generate edge-case rows for each input table, keyed by table name."""
    choice = random.Random(seed).choice

    def random_decimal(values):
        text = choice(values)
        return text and Decimal(text)

    def random_timestamp():
        return datetime.combine(choice(DAYS), datetime.min.time()) + timedelta(
            days=choice([0, 0, 1, 20, 21]), hours=choice([0, 5, 6, 23])
        )

    def random_date_string():
        day = choice(DAYS)
        us_date = f"{day.month}/{day.day}/{day.year}"
        variants = [
            f"{day}",
            f" {day} 23:00\n",
            f"{day}T23:00-06:00",
            us_date,
            f"{us_date} 7:05",
        ]
        return choice([*variants, choice(BAD_DATES)])

    def random_tax_override():
        return {"taxability": choice(TAXABILITIES), "decided_by": choice(["A", None])}

    def random_array(make_element):
        return choice(
            [None, [], *[[make_element() for _ in range(n)] for n in (1, 2, 4)]]
        )

    orders = [
        {
            "txn_date": random_date_string(),
            "device_number": choice(DEVICES),
            "sku": choice(SKUS),
            "product_desc": choice(DESCRIPTIONS),
            "qty": choice([1, 1, 1, 2, 8, 0, -1, None]),
            "net_sales": choice(AMOUNTS),
            "txn_status": choice(STATUSES),
            "source_file": f"file {n // 10}",
            "received_at": random_timestamp(),
        }
        for n in range(2500)
    ]
    resent_files = {
        "whole": orders[:10],
        "again": orders[:10],
        "doubled": orders[:10] + orders[:1],
    }
    resent_files |= {
        "mostly": orders[12:22],
        "too few": orders[33:43],
        "part": orders[50:53],
    }
    orders += [
        line | {"source_file": name, "received_at": random_timestamp()}
        for name, lines in resent_files.items()
        for line in lines
    ]
    rows_by_table = {
        "order_details": [
            line | {"line_id": -n} for n, line in enumerate(orders, start=1)
        ],
        "device_exports": [
            {
                "device_id": choice(DEVICES),
                "sold_at": choice([random_timestamp(), random_timestamp(), None]),
                "order_date": choice([*DAYS, None, None]),
                "sku": choice(SKUS),
                "gtin": choice(GTINS),
                "description": choice(DESCRIPTIONS),
                "class_label_raw": choice(CLASSES),
                "qty": choice([1, 2, None]),
                "unit_price": random_decimal(PRICES),
                "extended_price": random_decimal(PRICES),
                "discount": random_decimal(["0.00", "0.00", "0.25", "2.00", None]),
                "tax_collected": random_decimal(
                    ["0.08", "0.11", "0.00", "-0.08", None]
                ),
                "source_file": choice(["export a", "export b"]),
                "received_at": random_timestamp(),
            }
            for _ in range(2000)
        ],
        "sku_tax_class": [
            {
                "sku": (sku := choice(SKUS)),
                "product_class": choice(CLASSES),
                "assumed_taxability": choice(TAXABILITIES),
                "class_key": choice([sku, sku, sku, choice(SKUS)]),
            }
            for _ in range(40)
        ],
        "machine_map": [
            {
                "device_number": choice(DEVICES + DEVICES[:3] * 4),
                "jurisdiction_code": choice(CODES),
                "zip": choice(ZIPS),
                "effective_from": choice([*DAYS, *[None] * 6]),
                "effective_to": choice([*DAYS, date(2099, 12, 31), *[None] * 6]),
            }
            for _ in range(90)
        ],
        "jurisdiction_rates": [
            {
                "jurisdiction_code": choice(CODES[2:]),
                "component": choice(COMPONENTS),
                "rate": random_decimal(RATES),
                "rate_effective_from": choice([*DAYS, None]),
                "rate_effective_to": choice([*DAYS, date(9999, 12, 31), None]),
            }
            for _ in range(110)
        ],
        "jurisdictions": [
            {
                "jurisdiction_code": code,
                "jurisdiction_name": name,
                "zips": zips,
                "exemptions": [None]
                + [
                    {"class_category": choice(CLASSES), "component": choice(COMPONENTS)}
                    for _ in range(25)
                ],
            }
            for code, name, zips in [
                ("J1", "One", ["Z1", "Z1", "Z2", None]),
                ("J2", None, ["Z2", "Z3"]),
                ("J3", "Three", None),
                ("J4", "Four", ["Z4"]),
            ]
        ],
        "product_catalog": [
            {
                "entry_id": -n,
                "sku": choice(SKUS),
                "edition": choice(["master", "master", "refresh", "Refresh"]),
                "listed_on": choice([*DAYS[:2], None]),
                "gtin": choice(GTINS),
                "description": choice(DESCRIPTIONS[1::2]),
                "product_class": choice(CLASSES),
                "category": choice(CATEGORIES),
                "label_terms": random_array(lambda: choice(TERMS)),
                "unit_cost": random_decimal(["0.1250", "0.0050", "90000.0000", None]),
                "replaced_by": choice([choice(SKUS), choice(SKUS), "gone", None, None]),
                "tax_override": choice([None] * 5 + [random_tax_override()]),
            }
            for n in range(1, 90)
        ],
        "policy_sheet": [
            {
                "sheet_row": -n,
                "product_class": choice(CLASSES),
                "category": choice(CATEGORIES),
                "assumed_taxability": choice(TAXABILITIES),
                "rule_code": choice([" C-1 ", "", None]),
                "last_updated": choice([*DAYS, None, None]),
            }
            for n in range(1, 60)
        ],
        "taxability_rules": [
            {
                "rule_row": -n,
                "rule_code": choice([" R-1 ", None]),
                "rule_priority": choice([10, 45, None]),
                "product_class": choice(CLASSES),
                "label_word": choice(["PURÉE", " flour", "%", "salt "]),
                "taxability": choice(TAXABILITIES),
            }
            for n in range(1, 8)
        ],
        "filed_returns": [
            {
                "filing_id": -n,
                "license_no": choice(["L1", "L2"]),
                "device_number": choice(["01", None]),
                "filing_period": choice(["2025_Q3", "2025_Q4", "2030_Q1"]),
                "jurisdiction_code": choice(CODES),
                "filed_on": choice([*DAYS[:2], None]),
                "tax_filed": random_decimal(["0.00", "0.02", "0.03", None]),
            }
            for n in range(1, 120)
        ],
        "import_files": [
            {
                "file_path": path,
                "received_at": random_timestamp(),
                "file_bytes": content,
            }
            for path, content in make_edge_case_files().items()
        ],
        "column_map": [
            {"raw_header": None},
            {"raw_header": "Unsent", "target_header": "extra"},
        ],
        "return_form_layout": [{"line_no": -1, "terms": [None]}],
        "portal_columns": [
            {"column_no": 20, "upload_header": "state ", "components": ["ÄUSSERE"]}
        ],
    }
    for name in (
        "device_exports",
        "sku_tax_class",
        "machine_map",
        "jurisdiction_rates",
    ):
        rows_by_table[name] += rows_by_table[name][:10]
    return rows_by_table


def write_edge_case_tables(sample_dir, output_dir, seed=7):
    """Write the sample tables to ``output_dir`` with the edge-case rows appended."""
    for name, rows in make_edge_case_rows(seed).items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
