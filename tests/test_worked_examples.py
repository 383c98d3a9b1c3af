"""Test reports on small datasets against hand-calculated expected values.

Starting in 2025, jurisdiction 80104 charges 2.9% state and 5.2% city tax, and 80124 charges 2.9%
state and 4.6% city tax.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from levymill import layouts
from levymill.errors import ReproductionError
from levymill.jobs.releases import Releases
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.queries import (
    estimates,
    feeds,
    filing,
    mapping,
    rates,
    sign_off,
    tax_steps,
)
from tests.support.folders import list_parquet_files, read_single_csv
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    collect_multiset,
    collect_by_key,
)


def day(text):
    return text and date.fromisoformat(text)


def make_sale(
    sku,
    amount,
    sold="2025-10-01",
    device="007",
    received="2025-10-02",
    file="a",
    status="PAID",
):
    values = (
        None,
        sold,
        device,
        sku,
        None,
        1,
        amount,
        status,
        file,
        datetime.fromisoformat(received),
    )
    return dict(zip(layouts.ORDERS.columns, values, strict=True))


def make_device_sale(
    sku, gross, device="007", sold="2025-10-15", received="2025-11-01"
):
    date_fields = {
        "order_date": day(sold),
        "received_at": datetime.fromisoformat(received),
    }
    return {
        "device_id": device,
        "sku": sku,
        "extended_price": Decimal(gross),
        **date_fields,
    }


def rate(code, component, value, start="2025-01-01", end="2025-12-31"):
    values = (code, component, value and Decimal(value), day(start), day(end))
    return dict(zip(layouts.RATES.columns, values, strict=True))


def make_device_placement(device, code, start=None, end=None, zip_code=None):
    values = (device, code, None, zip_code, day(start), day(end))
    return dict(zip(layouts.MACHINE_MAP.columns, values, strict=True))


def make_product(sku, product_class, *terms, listed=None):
    values = {
        "product_class": product_class,
        "label_terms": list(terms),
        "listed_on": day(listed),
    }
    return {"sku": sku, "edition": "master", **values}


def ruling(product_class, taxability, last_updated=None):
    return {
        "product_class": product_class,
        "assumed_taxability": taxability,
        "last_updated": day(last_updated),
    }


def make_filing(device, code, amount, period="2025_Q4", on="2026-01-15"):
    site = {"license_no": "L", "device_number": device, "jurisdiction_code": code}
    return {
        **site,
        "filing_period": period,
        "filed_on": day(on),
        "tax_filed": Decimal(amount),
    }


DEFAULT_INPUTS = {
    "sku_tax_class": [
        {"sku": sku, "product_class": "Any", "assumed_taxability": taxability}
        for sku, taxability in {
            "COLA": "Taxable",
            "CHIPS": "Local Only",
            "WATER": "Exempt",
        }.items()
    ],
    "machine_map": [
        make_device_placement("007", "80104"),
        make_device_placement("008", "80104"),
        make_device_placement("009", "80124"),
    ],
    "jurisdictions": [
        {"jurisdiction_code": code, "zips": [code]} for code in ("80104", "80124")
    ],
    "jurisdiction_rates": [
        rate("80104", "State", "0.029"),
        rate("80104", "City", "0.052"),
        rate("80124", "State", "0.029"),
        rate("80124", "City", "0.046"),
    ],
}
SAMPLE_SALES = [
    make_sale("COLA", "100.00"),
    make_sale("CHIPS", "50.00"),
    make_sale("WATER", "20.00"),
]
OPTIONAL_LAYOUTS = (layouts.FORM_LAYOUT, layouts.PORTAL_COLUMNS)


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes the default lookups and given tables, adding IDs as needed."""

    def write_tables(**tables):
        for layout in (layouts.ORDERS, layouts.DEVICE_EXPORTS, *layouts.LOOKUPS):
            first_field, rows = layout.fields[0], (DEFAULT_INPUTS | tables).get(
                layout.name, []
            )
            if first_field.data_type.typeName() == "long":
                rows = [
                    row | {first_field.name: row_id}
                    for row_id, row in enumerate(rows, start=1)
                ]
            if rows or layout not in OPTIONAL_LAYOUTS:
                pq.write_table(
                    make_arrow_table(layout, *rows), tmp_path / f"{layout.name}.parquet"
                )
        return str(tmp_path)

    return write_tables


def assert_matches_table(df, expected_table):
    """Assert that ``df`` matches a text table: one row per line, ``|``-delimited, ``-`` for null."""
    actual = [
        tuple("-" if v is None else str(v) for v in row)
        for row in collect_multiset(df).elements()
    ]
    lines = expected_table.strip().splitlines()
    assert_same_rows(
        actual, [tuple(cell.strip() for cell in line.split("|")) for line in lines]
    )


def test_filing_return(spark, folder):
    # Tax on 1.00 is 8 cents (2.86 state, 5.14 city); the remaining cent is allocated to the state.
    extra_sales = [
        make_sale("COLA", "1.00", "2025-09-30"),
        make_sale("COLA", "-10.00"),
        make_sale("COLA", "9", status=""),
    ]
    data_dir = folder(
        order_details=[
            *SAMPLE_SALES,
            *extra_sales,
            make_sale("COLA", "5.00", device="unknown"),
        ]
    )
    assert_matches_table(
        filing.filing_return(spark, data_dir),
        """
        2025_Q3 | 80104 | state | 1 |   1.00 |  0.00 |   1.00 | 0.03
        2025_Q3 | 80104 | city  | 1 |   1.00 |  0.00 |   1.00 | 0.05
        2025_Q4 | 80104 | state | 4 | 160.00 | 70.00 |  90.00 | 2.61
        2025_Q4 | 80104 | city  | 4 | 160.00 | 20.00 | 140.00 | 7.28
        2025_Q4 | -     | -     | 1 |   5.00 |  0.00 |   5.00 | 0.00
        """,
    )


def test_return_form_lines(spark, folder, tmp_path):
    def make_form_line(label, *terms):
        terms = [
            {"measure": measure, "factor": Decimal(factor)} for measure, factor in terms
        ]
        return {"line_label": label, "terms": terms}

    data_dir = folder(
        order_details=[*SAMPLE_SALES, make_sale("COLA", "5.00", sold="unknown")],
        jurisdiction_rates=[
            rate("80104", name, value)
            for name, value in {
                "State": "0.029",
                "City": "0.04",
                "County": "0.01",
                "RTD": "0.002",
            }.items()
        ],
        return_form_layout=[
            make_form_line(
                "Taxable", ("GROSS ", "1"), ("exempt", "-1"), ("state_exempt", "-1")
            ),
            make_form_line("Tax", ("tax", "1"), ("credit", "-1")),
            make_form_line("Fee", ("tax", "0.025"), ("tax", "0.025")),
        ],
        portal_columns=[
            {"upload_header": "State", "components": ["State"]},
            {"upload_header": "Local", "components": [" CITY", "county", "state"]},
        ],
    )
    filing.return_form_lines(spark, data_dir, f"{tmp_path}/out")
    # The fees are 0.145, 0.375 and 0.015 before half-even rounding to cents.
    assert [
        row[3:]
        for row in read_single_csv(tmp_path / "out/return_upload_csv/period=2025_Q4")
    ] == [
        ["line_label", "State", "Local", "Unassigned"],
        ["Taxable", "100.00", "150.00", "150.00"],
        ["Tax", "2.90", "7.50", "0.30"],
        ["Fee", "0.14", "0.38", "0.02"],
    ]


def test_return_form_lines_uses_default_layout(spark, folder):
    form_lines_df = filing.return_form_lines(spark, folder(order_details=SAMPLE_SALES))
    amounts = collect_by_key(
        form_lines_df.filter("upload_header = 'State'"), "line_no", "amount"
    )
    assert amounts == {1: 170, 2: 20, 3: 50, 4: 70, 5: 100, 6: Decimal("2.90")}


def test_summary_rollup(spark, folder):
    extra_sales = [
        make_sale("COLA", "10.00", device="008"),
        make_sale("COLA", "5.00", device=None),
    ]
    assert_matches_table(
        filing.summary_rollup(spark, folder(order_details=SAMPLE_SALES + extra_sales)),
        """
        device       | 80104 | 007 | 3 | 100.00 | 50.00 | 20.00 | 10.70
        device       | 80104 | 008 | 1 |  10.00 |  0.00 |  0.00 |  0.81
        device       | -     | -   | 1 |   5.00 |  0.00 |  0.00 |  0.00
        jurisdiction | 80104 | -   | 4 | 110.00 | 50.00 | 20.00 | 11.51
        jurisdiction | -     | -   | 1 |   5.00 |  0.00 |  0.00 |  0.00
        total        | -     | -   | 5 | 115.00 | 50.00 | 20.00 | 11.51
        """,
    )


def test_filing_parity_overall_and_by_device(spark, folder):
    data_dir = folder(
        device_exports=[
            make_device_sale("COLA", "108.10"),
            make_device_sale("COLA", "107.50", "009"),
            make_device_sale("COLA", "10.81", sold="2025-09-30"),
        ],
        filed_returns=[
            make_filing("007", "80104", "99.00"),
            make_filing("007", "80104", "8.00"),
            make_filing("008", "80104", "0.12"),
            make_filing("009", "80124", "7.47"),
            make_filing("009", "80124", "7.50", on="2026-01-14"),
        ],
    )
    assert_matches_table(
        sign_off.filing_parity(spark, data_dir),
        """
        2025_Q3 | 80104 | 0.81 | -    | -     | not_filed
        2025_Q4 | 80104 | 8.10 | 8.12 | -0.02 | ok
        2025_Q4 | 80124 | 7.50 | 7.47 |  0.03 | mismatch
        """,
    )
    assert_matches_table(
        sign_off.filing_parity_by_device(spark, data_dir),
        """
        2025_Q3 | 80104 | 007 | 0.81 | -    | -    | not_filed
        2025_Q4 | 80104 | 007 | 8.10 | 8.00 | 0.10 | mismatch
        2025_Q4 | 80104 | 008 | -    | 0.12 | -    | not_computed
        2025_Q4 | 80124 | 009 | 7.50 | 7.47 | 0.03 | mismatch
        """,
    )


def test_sentinel_rates(spark, folder):
    rates_corrected_in_november = [
        rate("80124", "City", "0.045", end="2025-10-31"),
        rate("80124", "City", "0.046", start="2025-11-01"),
    ]
    boundary_sales = [
        make_sale("COLA", "100.00", sale_date, "009")
        for sale_date in ("2025-10-31", "2025-11-01")
    ]
    data_dir = folder(
        order_details=SAMPLE_SALES + boundary_sales,
        jurisdiction_rates=DEFAULT_INPUTS["jurisdiction_rates"][:3]
        + rates_corrected_in_november,
    )
    assert_matches_table(
        sign_off.sentinel_rates(spark, data_dir),
        """
        80104 | 2025_Q4 | 0.081000 | 0.052000 | 3 | 0 | 170.00 | 10.70 | True
        80124 | 2025_Q4 | 0.075000 | 0.046000 | 2 | 1 | 200.00 | 14.90 | False
        """,
    )


def test_golden_scenario_check(spark, folder):
    data_dir = folder(
        product_catalog=[
            make_product("BAR", "Candy", "Wheat Flour"),
            make_product("DROPS", "Candy", "flourless"),
            make_product("CHIPS", "Snack"),
            make_product("PEN", "Office"),
        ],
        policy_sheet=[ruling("Candy", "Taxable"), ruling("Snack", "Local Only")],
        device_exports=[
            *[
                make_device_sale(sku, "1.00")
                for sku in ("BAR", "DROPS", "CHIPS", "CHIPS", "PEN")
            ],
            make_device_sale("BAR", "1.00", sold="2025-09-30"),
        ],
    )
    assert_matches_table(
        sign_off.golden_scenario_check(spark, data_dir),
        """
        80104 | flour_candy | 1 | 1 | False
        80104 | plain_candy | 1 | 0 | True
        80104 | food        | 2 | 0 | True
        """,
    )


def test_late_sales_amendments(spark, folder):
    lines = [
        make_sale("COLA", "100.00", "2025-09-30", received="2025-10-20 23:59:59"),
        make_sale("COLA", "10.00", "2025-07-01", received="2025-10-21"),
        make_sale("COLA", "10.00", "2025-10-01", received="2025-10-21"),
    ]
    assert_matches_table(
        filing.late_sales_amendments(spark, folder(order_details=lines)),
        "2025_Q3 | 80104 | 2025-10-20 | 1 | 10.00 | 0.81 | 8.10 | 8.91 | 2025-10-21 00:00:00",
    )


def test_rate_window_dq(spark, folder):
    rate_windows = [
        rate("A", "City", "0.01", "2025-01-01", "2025-03-31"),
        rate("A", "City", "0.02", "2025-04-01", "2025-06-30"),
        rate("A", "CITY", "0.03", "2025-06-30", "2025-08-31"),
        rate("A", "City", "0.04", "2025-09-02", "2025-12-31"),
        rate("B", "State", "1"),
        *[rate("C", "State", "0")] * 2,
        rate("D", "State", "0.01", end="2024-12-31"),
        rate(None, "State", "0.01", end=None),
    ]
    assert_matches_table(
        rates.rate_window_dq(spark, folder(jurisdiction_rates=rate_windows)),
        """
        A | CITY  | 0.030000 | 2025-06-30 | 2025-08-31 | OVERLAP       | 2025-06-30 | 2025-06-30
        A | City  | 0.040000 | 2025-09-02 | 2025-12-31 | GAP           | 2025-09-01 | 2025-09-01
        B | State | 1.000000 | 2025-01-01 | 2025-12-31 | BAD_RATE      | -          | -
        C | State | 0.000000 | 2025-01-01 | 2025-12-31 | DUPLICATE     | -          | -
        D | State | 0.010000 | 2025-01-01 | 2024-12-31 | REVERSED      | -          | -
        - | State | 0.010000 | 2025-01-01 | -          | MISSING_KEY   | -          | -
        - | State | 0.010000 | 2025-01-01 | -          | MISSING_BOUND | -          | -
        """,
    )


def test_machine_map_dq(spark, folder):
    placements = [
        make_device_placement("1", "80104", None, "2025-03-31"),
        make_device_placement("1", "80124", "2025-04-01", "2025-06-30"),
        make_device_placement("1", "80104", "2025-06-30", "2025-08-31"),
        make_device_placement("1", "80104", "2025-09-02"),
        *[make_device_placement("2", "80104", zip_code="80124")] * 2,
        make_device_placement("3", "99999", "2025-02-01", "2025-01-31"),
        make_device_placement(None, None),
    ]
    assert_matches_table(
        mapping.machine_map_dq(spark, folder(machine_map=placements)).drop(
            "jurisdiction_name"
        ),
        """
        1 | 80124 | -     | 2025-04-01 | 2025-06-30 | OVERLAP
        1 | 80104 | -     | 2025-06-30 | 2025-08-31 | OVERLAP
        1 | 80104 | -     | 2025-09-02 | -          | GAP
        2 | 80104 | 80124 | -          | -          | DUPLICATE
        2 | 80104 | 80124 | -          | -          | ZIP_MISMATCH
        3 | 99999 | -     | 2025-02-01 | 2025-01-31 | REVERSED
        3 | 99999 | -     | 2025-02-01 | 2025-01-31 | UNKNOWN_CODE
        - | -     | -     | -          | -          | NO_DEVICE
        - | -     | -     | -          | -          | NO_CODE
        """,
    )


def test_key_repair_suggestions(spark, folder):
    lines = [
        make_sale("cola", "1.00"),
        make_sale("COLA", "2.00", device="7"),
        make_sale("TEA", "4.00", device="8"),
    ]
    data_dir = folder(
        order_details=lines,
        machine_map=[
            make_device_placement(device, "80104") for device in ("007", "008", "08")
        ],
    )
    assert_matches_table(
        mapping.key_repair_suggestions(spark, data_dir),
        """
        sku    | cola | COLA | 1 | 1.00
        device | 7    | 007  | 1 | 2.00
        """,
    )


def test_unreadable_amount_exposure(spark, folder):
    lines = [
        make_sale("COLA", amount)
        for amount in ("$1,000.00", "1,50", "(10.00)", "n/a", "2.00")
    ]
    assert_matches_table(
        feeds.unreadable_amount_exposure(spark, folder(order_details=lines)),
        "2025_Q4 | 80104 | 4 | 3 | 991.50 | 80.31",
    )


def test_resent_file_exposure(spark, folder):
    days_by_file = {
        "a": (1, 2, 3, 4, 5),
        "same": (1, 2, 3, 4, 5),
        "most": (1, 2, 3, 4, 6),
        "some": (1, 2, 3, 7, 8),
    }
    lines = [
        make_sale("COLA", "10.00", f"2025-10-0{n}", file=name)
        for name in days_by_file
        for n in days_by_file[name]
    ]
    assert_matches_table(
        feeds.resent_file_exposure(spark, folder(order_details=lines)),
        "2025_Q4 | 80104 | 10 | 100.00 | 8.10 | 4.05",
    )


def test_combined_rate_includes_jurisdictions_without_devices(spark, folder):
    assert_matches_table(
        tax_steps.combined_rate(
            spark, folder(machine_map=[make_device_placement("007", "80104")])
        ),
        """
        80104 | 1 | 0.052000 | 0.081000
        80124 | 0 | 0.046000 | 0.075000
        """,
    )


def test_forecast_for_new_jurisdiction_uses_its_own_baseline(spark, folder):
    lines = [make_sale("COLA", "100.00", f"2025-0{month}-15") for month in range(1, 10)]
    data_dir = folder(
        order_details=[*lines, make_sale("COLA", "100.00", "2025-09-15", "009")]
    )
    october_df = estimates.tax_liability_forecast(spark, data_dir).filter(
        "sale_month = '2025-10-01'"
    )
    forecast = collect_by_key(october_df, "jurisdiction_code", "forecast_tax")
    assert forecast == pytest.approx({"80104": 8.10, "80124": 7.50})


def test_releases_are_snapshotted_reproduced_and_reconciled(spark, folder, tmp_path):
    def make_q3_sale(sku, received):
        return make_device_sale(sku, "108.10", sold="2025-09-30", received=received)

    data_dir = folder(
        product_catalog=[
            make_product("GUM", "Gum"),
            make_product("H2O", "Water", listed="2025-10-21"),
        ],
        policy_sheet=[
            ruling("Water", "Exempt"),
            ruling("Gum", "Exempt", "2025-10-20"),
            ruling("Gum", "Taxable", "2025-10-21"),
        ],
        device_exports=[
            *[
                make_q3_sale(sku, "2025-10-20 23:59:59")
                for sku in ("GUM", "GUM", "H2O")
            ],
            make_q3_sale("GUM", "2025-10-21"),
            make_device_sale("GUM", "108.10"),
            make_device_sale("GUM", "1.00", sold=None),
        ],
    )
    output_dir = tmp_path / "out"
    assert_matches_table(
        filing.release_reproduction(spark, data_dir, str(output_dir), "v1"),
        """
        2025_Q3 | 80104 | 2025-10-20 | 3 | 1 | 8.10 | -8.10 | 16.20 | 8.10 | 24.30
        2025_Q4 | 80104 | 2026-01-20 | 1 | 0 | 8.10 |  0.00 |  0.00 | 0.00 |  8.10
        """,
    )
    releases = Releases(spark, str(output_dir), "v1")
    files_before = list_parquet_files(output_dir / "runs")
    assert (
        releases.freeze(Books.open(spark, data_dir)) == []
        and list_parquet_files(output_dir / "runs") == files_before
    )

    (rates_dir,) = output_dir.glob("runs/*/jurisdiction_rates.parquet")
    pq.write_table(
        make_arrow_table(layouts.RATES, rate("80104", "RTD", "0.01")),
        rates_dir / "added.parquet",
    )
    with pytest.raises(ReproductionError, match="2025_Q4"):
        releases.reproduce(["2025_Q4"])


def test_releases_deduplicate_taxability_lookups_for_sold_skus(
    spark, folder, tmp_path, monkeypatch
):
    sale_dates = ("2025-02-01", "2025-05-01", "2025-08-01")
    data_dir = folder(
        product_catalog=[make_product(sku, "Gum") for sku in ("GUM", "UNSOLD")],
        policy_sheet=[ruling("Gum", "Exempt"), ruling("Gum", "Taxable", "2025-08-01")],
        device_exports=[
            make_device_sale("GUM", "108.10", sold=sale_date, received=sale_date)
            for sale_date in sale_dates
        ],
    )
    recorded_lookups = []
    original_audit_fact = facts.audit_fact

    def audit_fact_spy(exports, lookups, *args):
        recorded_lookups.append(
            collect_multiset(lookups.sku_taxability, "sku", "assumed_taxability_final")
        )
        return original_audit_fact(exports, lookups, *args)

    monkeypatch.setattr(facts, "audit_fact", audit_fact_spy)
    releases = Releases(spark, str(tmp_path / "out"), "v1")
    releases.freeze(Books.open(spark, data_dir))
    (fact_df,) = releases.reproduce()
    assert recorded_lookups == [{("GUM", "Exempt"): 1, ("GUM", "Taxable"): 1}] * 2
    tax_by_quarter = collect_by_key(fact_df, "release_quarter", "sales_tax_computed")
    assert tax_by_quarter == {"2025_Q1": 0, "2025_Q2": 0, "2025_Q3": Decimal("8.10")}

    (part_file,) = tmp_path.glob("out/runs/*/audit_fact_rows/*=2025_Q2/*.parquet")
    part_file.with_name("repeated.parquet").write_bytes(part_file.read_bytes())
    with pytest.raises(ReproductionError, match="differs in 2025_Q2$"):
        releases.reproduce()
