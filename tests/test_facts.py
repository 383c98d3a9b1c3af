"""Tests for the tax fact tables, using small inputs with hand-calculated results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from levymill import layouts
from levymill.errors import InputError
from levymill.operators.columns import conform_to_layout
from levymill.operators.orders import normalize_orders
from levymill.operators.policy import taxability_map
from levymill.operators.tax import allocate_line_tax
from levymill.plans.books import Books
from levymill.reports import coverage, sign_off, summaries
from levymill.settings import Settings
from levymill.sources.source_folder import SourceFolder
from levymill.sources.tables import Tables
from tests.support.folders import SAMPLE_INPUTS, write_csv_inputs
from tests.support.frames import (
    collect_multiset,
    collect_by_key,
    make_df,
    make_input_df,
)

RATE_EFFECTIVE_DATES = {
    "rate_effective_from": date(2025, 1, 1),
    "rate_effective_to": date(2025, 12, 31),
}


def to_decimals(*values):
    return tuple(map(Decimal, values))


def make_sale(line_id, net_sales="1.00", **overrides):
    defaults = {
        "txn_date": "2025-10-01",
        "device_number": "D",
        "sku": "S",
        "txn_status": "PAID",
    }
    return defaults | {"line_id": line_id, "net_sales": net_sales} | overrides


def rate(component, value, **overrides):
    row = {"jurisdiction_code": "J", "component": component, "rate": Decimal(value)}
    return row | RATE_EFFECTIVE_DATES | overrides


@pytest.fixture
def books_of(spark):
    """Return a factory that builds ``Books`` from the given rows.

    By default, device D maps to jurisdiction J and all other tables are empty.
    """

    def build_books(settings=None, **rows):
        rows = {
            "machine_map": [{"device_number": "D", "jurisdiction_code": "J"}]
        } | rows
        tables = Tables(
            lambda layout: make_input_df(spark, layout, *rows.get(layout.name, []))
        )
        return Books(tables, settings or Settings())

    return build_books


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    folder = write_csv_inputs(tmp_path_factory.mktemp("sample"), **SAMPLE_INPUTS)
    return Books(SourceFolder(spark, folder))


def test_flat_fact_on_sample_data(sample):
    assert collect_by_key(sample.flat_fact, "sku", "applied_rate", "line_tax") == {
        "SKU-TWIX": to_decimals("0.052", "0.08"),
        "SKU-SKITTLES": to_decimals("0.075", "0.08"),
        "SKU-WATER": to_decimals("0", "0"),
        "SKU-COFFEE": to_decimals("0.081", "0.20"),
    }
    summary_df = summaries.mapped_summary(sample.flat_fact)
    assert collect_by_key(
        summary_df, "jurisdiction_code", "net_sales", "tax_collected"
    ) == {
        "80104": to_decimals("5.00", "0.28"),
        "80124": to_decimals("1.00", "0.08"),
    }


def test_component_fact_on_sample_data(sample):
    assert collect_by_key(
        sample.component_fact, "sku", "tax_state", "tax_other", "tax_total"
    ) == {
        "SKU-TWIX": to_decimals("0", "0.08", "0.08"),
        "SKU-SKITTLES": to_decimals("0.03", "0.05", "0.08"),
        "SKU-WATER": to_decimals("0", "0", "0"),
        "SKU-COFFEE": to_decimals("0.07", "0.13", "0.20"),
    }


def test_rate_date_ranges_are_inclusive_and_unmatched_lines_are_kept(books_of):
    txn_dates = ["2024-12-31", "2025-01-01", "2025-06-30", "2025-07-01", "soon"]
    books = books_of(
        order_details=[
            make_sale(n, txn_date=txn_date) for n, txn_date in enumerate(txn_dates)
        ],
        jurisdiction_rates=[
            rate("City", "0.01", rate_effective_to=date(2025, 6, 30)),
            rate("City", "0.02", rate_effective_from=date(2025, 7, 1)),
            rate("County", "0.5", rate_effective_from=None),
        ],
    )
    assert collect_by_key(books.filing_fact, "line_id", "has_rate", "line_tax") == {
        0: (False, 0),
        1: (True, Decimal("0.01")),
        2: (True, Decimal("0.01")),
        3: (True, Decimal("0.02")),
        4: (False, 0),
    }


def test_intermediate_rounding_to_four_decimals_can_add_a_cent(books_of):
    books = books_of(
        order_details=[make_sale(1, "0.44")], jurisdiction_rates=[rate("City", "0.034")]
    )
    assert books.filing_fact.first().line_tax == Decimal("0.01")
    assert books.component_fact.first().tax_total == Decimal("0.02")


def test_tax_is_rounded_separately_for_overlapping_component_rates(books_of):
    overlapping_rates = [
        rate("City", value) for value in ("0.001249", "0.001248", "0.001247", "0.00134")
    ]
    books = books_of(
        order_details=[make_sale(1)], jurisdiction_rates=overlapping_rates * 2
    )
    # 0.0012 + 0.0012 + 0.0012 + 0.0013 is below half a cent; the unrounded sum is above it.
    assert books.component_fact.first().tax_city == 0


def test_flat_local_only_rate_is_never_negative(books_of):
    books = books_of(
        order_details=[make_sale(1)],
        sku_tax_class=[{"class_key": "S", "assumed_taxability": "Local Only"}],
        jurisdiction_rates=[rate("City", "0.02")],
    )
    assert books.flat_fact.first().applied_rate == 0


def test_allocation_uses_largest_remainder_and_breaks_ties_by_name(books_of):
    books = books_of(
        order_details=[make_sale(1, "0.50"), make_sale(2, "-0.50")],
        jurisdiction_rates=[
            rate("State", "0.038"),
            rate("RTD", "0.01"),
            rate("City", "0.01"),
        ],
    )
    allocations_df = allocate_line_tax(books.filing_fact, books.lookups.split_weights)
    assert collect_multiset(
        allocations_df, "line_id", "component", "component_tax"
    ) == Counter(
        (line_id, component, sign * Decimal(tax))
        for line_id, sign in ((1, 1), (2, -1))
        for component, tax in (("state", "0.02"), ("city", "0.01"), ("rtd", "0"))
    )


@pytest.mark.parametrize(
    ("allowed", "outcome"), [(True, ("J", "zip")), (False, (None, "unresolved"))]
)
def test_zip_fallback_respects_setting(books_of, allowed, outcome):
    books = books_of(
        Settings(allow_zip_fallback=allowed),
        order_details=[make_sale(1)],
        machine_map=[{"device_number": "D", "zip": "01234"}],
        jurisdictions=[{"jurisdiction_code": "J", "zips": ["01234", "01234"]}],
    )
    assert collect_by_key(
        books.filing_fact, "line_id", "jurisdiction_code", "resolved_by"
    ) == {1: outcome}


def test_audit_fact_uses_configured_time_zone_and_filing_frequency(books_of):
    row = {
        "device_id": "D",
        "sold_at": datetime(2026, 1, 1, 6),
        "extended_price": Decimal("2.50"),
    }
    rows = {"device_exports": [row], "jurisdiction_rates": [rate("State", "0.081")]}
    columns = ("filing_period", "true_sales", "sales_tax_computed")
    denver_df = books_of(**rows).audit_fact
    utc_df = books_of(
        Settings(filing_frequency="Monthly", time_zone="UTC"), **rows
    ).audit_fact
    assert list(collect_multiset(denver_df, *columns)) == [
        ("2025_Q4", *to_decimals("2.31", "0.19"))
    ]
    assert list(collect_multiset(utc_df, *columns)) == [
        ("2026_M01", *to_decimals("2.50", "0"))
    ]


def test_effective_rate_applies_overrides_rules_policy_and_local_exemptions(books_of):
    override = {"tax_override": {"taxability": "Exempt", "decided_by": "Finance"}}
    products = {
        "flour candy": {
            "product_class": "Candy",
            "label_terms": ["sugar", "Wheat Flour"],
        },
        "plain candy": {"product_class": "Candy", "label_terms": ["sugar"]},
        "ruled candy": {"product_class": "Candy", "label_terms": ["flour"]} | override,
        "supplement": {"product_class": "Water", "label_terms": ["Supplement Facts"]},
        "water": {"product_class": "Water"},
        "diapers": {"product_class": "Hygiene"},
    }
    policy = {"Candy": "Taxable", "Water": "Exempt", "Hygiene": "Local Only"}
    base_sale = {"device_id": "D", "order_date": date(2025, 10, 1)}
    exemption = {"class_category": "hygiene", "component": "CITY"}
    books = books_of(
        device_exports=[base_sale | {"sku": sku} for sku in [*products, "unlisted"]],
        product_catalog=[product | {"sku": sku} for sku, product in products.items()],
        policy_sheet=[
            {"product_class": k, "assumed_taxability": v} for k, v in policy.items()
        ],
        taxability_rules=[
            {
                "product_class": "Candy",
                "label_word": "flour",
                "taxability": "Local Only",
            },
            {"label_word": "supplement facts", "taxability": "Taxable"},
        ],
        jurisdictions=[{"jurisdiction_code": "J", "exemptions": [exemption]}],
        jurisdiction_rates=[
            rate("State", "0.029"),
            rate("City", "0.042"),
            rate("County", "0.01"),
        ],
    )
    assert collect_by_key(
        books.audit_fact, "sku", "taxability_decision_path", "eff_total_rate"
    ) == {
        "flour candy": ("RULE", Decimal("0.052")),
        "plain candy": ("CLASS", Decimal("0.081")),
        "ruled candy": ("OVERRIDE", 0),
        "supplement": ("RULE", Decimal("0.081")),
        "water": ("CLASS", 0),
        "diapers": ("CLASS", Decimal("0.01")),
        "unlisted": ("DEFAULT", Decimal("0.081")),
    }


def test_max_amount_at_extreme_rate_does_not_overflow(books_of):
    books = books_of(
        order_details=[make_sale(1, "999999999.99")],
        jurisdiction_rates=[rate("State", "290.000001"), rate("City", "699.999999")],
    )
    allocations_df = allocate_line_tax(books.filing_fact, books.lookups.split_weights)
    expected_tax = Decimal("989999999990.10")
    assert (
        sum(collect_by_key(allocations_df, "component", "component_tax").values())
        == expected_tax
    )
    assert books.component_fact.first().tax_total == expected_tax


def test_empty_input_produces_grand_total_rows(books_of):
    fact_df = books_of().filing_fact
    assert list(collect_multiset(summaries.device_rollup(fact_df))) == [
        ("total", None, None, 0, 0, 0, 0, 0)
    ]
    assert list(collect_multiset(coverage.coverage_summary(fact_df))) == [
        ("all", None, 0, 0, 0, 0, 0, None, None, False)
    ]


def test_valid_inputs_pass_all_acceptance_checks(books_of):
    sentinel = sign_off.Sentinel("J", Decimal("0.081"), Decimal("0.052"))
    export = {
        "device_id": "D",
        "order_date": date(2025, 10, 1),
        "extended_price": Decimal("2.50"),
    }
    filed_return = {
        "filing_period": "2025_Q4",
        "jurisdiction_code": "J",
        "tax_filed": Decimal("0.21"),
    }
    books = books_of(
        order_details=[make_sale(1)],
        sku_tax_class=[{"sku": "S", "product_class": "Gum"}],
        jurisdictions=[{"jurisdiction_code": "J"}],
        jurisdiction_rates=[rate("State", "0.029"), rate("City", "0.052")],
        device_exports=[export],
        filed_returns=[filed_return],
    )
    checks_df = sign_off.run_acceptance_checks(books, sentinels=[sentinel])
    assert (
        list(collect_by_key(checks_df, "check_name", "passed").values()) == [True] * 9
    )


def test_order_column_aliases_resolve_by_priority_without_null_fallback(spark):
    schema = (
        "Date string, Timestamp string, Device int, ` SKU ` string, Net_Sales double"
    )
    orders_df = make_df(
        spark, f"{schema}, Description string", ("1/2/2025", None, 7, "S", 1.5, "Gum")
    )
    line = normalize_orders(orders_df).first()
    assert (line.txn_date, line.device_number, line.product_desc) == (None, "7", "Gum")
    assert (line.sku, line.net_sales, line.is_paid) == ("S", Decimal("1.50"), True)


def test_leftmost_jurisdiction_column_takes_precedence(spark):
    schema = (
        "Device_Number string, `Jurisdiction Code` string, Jurisdiction_Code string"
    )
    machines_df = conform_to_layout(
        make_df(spark, schema, ("D", "left", "right")), layouts.MACHINE_MAP
    )
    assert machines_df.first().jurisdiction_code == "left"


def test_error_lists_all_missing_inputs_and_columns(spark):
    tables = Tables.from_frames(order_details=make_df(spark, "SKU string, Date string"))
    with pytest.raises(InputError) as exc_info:
        tables.require(layouts.ORDERS, layouts.RATES)
    assert exc_info.value.problems == (
        "order_details lacks required columns: device_number, net_sales",
        "missing input: jurisdiction_rates",
    )


def test_policy_sheet_requires_key_column_and_prefers_combined_key(spark):
    with pytest.raises(InputError, match="no class or category column"):
        taxability_map(make_df(spark, "`Rule Code` string"))
    schema = (
        "`Class/Category` string, Category string, `Rule Code` string, Rule_Code string"
    )
    row = taxability_map(
        make_df(spark, schema, (" candy/bar ", "x", None, "ignored"))
    ).first()
    assert (row.class_category, row.rule_code) == ("CANDY/BAR", None)
