"""Builders for the four tax fact tables.

Each is a chain of lookup joins and a projection that produces one output row per input row without
aggregation. Batch and streaming jobs share the same code. Facts retain their input columns for
downstream reports; the ``*_COLUMNS`` lists define the published columns.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.money import RATE, coalesce_zero, calculate_tax
from levymill.functions.periods import filing_period
from levymill.functions.taxability import TAXABLE, applied_rate, due_rate, local_share
from levymill.operators.joins import lookup_join
from levymill.operators.orders import normalize_orders, filter_paid
from levymill.operators.placements import get_placements_as_of, with_jurisdiction
from levymill.operators.policy import BY_DEFAULT
from levymill.operators.rates import get_rates_as_of, with_rates
from levymill.operators.sku_classes import sku_classes, with_tax_class
from levymill.operators.tax import (
    TAX_COLUMNS,
    with_backed_out_tax,
    with_component_taxes,
    with_line_tax,
)
from levymill.plans.lookups import Lookups

SNAPSHOT_DAY = date(2025, 10, 1)
# Colorado's state sales-tax rate, which the flat calculation subtracts for local-only sales.
STATE_RATE = Decimal("0.029")

# The lookups that each fact joins, for ``Lookups.frozen``.
FILING_LOOKUPS = ("sku_classes", "stays", "rate_timeline")
COMPONENT_LOOKUPS = ("sku_classes", "stays", "component_rates")
AUDIT_LOOKUPS = ("sku_taxability", "stays", "rate_timeline", "waived_rates")

FILING_COLUMNS = [
    "line_id",
    "txn_date",
    "filing_period",
    "device_number",
    "sku",
    "product_class",
    "taxability",
    "jurisdiction_code",
    "net_sales",
    "has_rate",
    "state_rate",
    "local_rate",
    "applied_rate",
    "line_tax",
]
COMPONENT_COLUMNS = [
    "line_id",
    "txn_date",
    "device_number",
    "sku",
    "jurisdiction_code",
    "taxability",
    "net_sales",
    *TAX_COLUMNS,
]
FLAT_COLUMNS = [
    "line_id",
    "txn_date",
    "device_number",
    "sku",
    "product_desc",
    "qty",
    "net_sales",
    "product_class",
    "taxability",
    "jurisdiction_code",
    "zip",
    "combined_rate",
    "applied_rate",
    "line_tax",
]
AUDIT_COLUMNS = [
    "device_id",
    "device_name",
    "jurisdiction_code",
    "jurisdiction_name",
    "sold_at",
    "order_date",
    "gtin",
    "description",
    "class_category",
    "assumed_taxability_final",
    "rule_code",
    "taxability_override_source",
    "taxability_decision_path",
    "eff_state_rate",
    "eff_local_rate",
    "eff_total_rate",
    "extended_price",
    "qty",
    "discount",
    "taxable_gross",
    "nontax_gross",
    "true_sales",
    "sales_tax_computed",
    "source_file",
    "source_sheet",
]


def mapped_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Add product class, taxability and jurisdiction to normalized order lines."""
    return with_jurisdiction(with_tax_class(lines, lookups.sku_classes), lookups.stays)


def build_mapped_sales(orders: DataFrame, lookups: Lookups) -> DataFrame:
    """Normalize raw orders, filter to paid lines, and add class, taxability and jurisdiction."""
    return mapped_lines(filter_paid(normalize_orders(orders)), lookups)


def filing_fact(mapped_sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the fact for tax returns: apply effective-dated rates to net sales and round once."""
    sales_with_rates = with_rates(mapped_sales, lookups.rate_timeline)
    period = filing_period("txn_date", lookups.settings.filing_frequency)
    return with_line_tax(sales_with_rates).withColumn("filing_period", period)


def component_fact(mapped_sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Add one tax column per rate component, each first calculated to four decimal places."""
    return with_component_taxes(mapped_sales, lookups.component_rates)


def flat_fact(
    lines: DataFrame,
    lookups: Lookups,
    snapshot_date: date = SNAPSHOT_DAY,
    state_rate: Decimal = STATE_RATE,
) -> DataFrame:
    """Calculate tax at one combined rate per jurisdiction, using lookups as of ``snapshot_date``.

    This is a quick estimate that ignores sale dates. The SKU sheet's join key is ``class_key``.
    """
    tables = lookups.tables
    classes = sku_classes(tables[layouts.TAX_CLASSES], key="class_key")
    devices = get_placements_as_of(tables[layouts.MACHINE_MAP], snapshot_date)
    combined_rates = get_rates_as_of(tables[layouts.RATES], snapshot_date).drop(
        "local_rate"
    )

    mapped_sales = lookup_join(with_tax_class(lines, classes), devices, "device_number")
    local_rate = local_share("combined_rate", F.lit(state_rate))
    return (
        lookup_join(mapped_sales, combined_rates, "jurisdiction_code")
        .withColumn("combined_rate", coalesce_zero("combined_rate", RATE))
        .withColumn(
            "applied_rate", applied_rate("taxability", "combined_rate", local_rate)
        )
        .withColumn("line_tax", calculate_tax("net_sales", "applied_rate"))
    )


def audit_fact(
    exports: DataFrame, lookups: Lookups, applies: Column | None = None
) -> DataFrame:
    """Back tax out of the prices in normalized vendor rows and record how taxability was decided.

    Taxability comes from the catalog and finance's policy, and the rates exclude any portion the
    jurisdiction waives for the product's class. ``order_date`` is set to the local sale date. If a
    SKU has multiple taxability rows, the ``applies`` join condition must match at most one per sale.
    """
    taxability_col = "assumed_taxability_final"
    classified = lookup_join(
        exports, lookups.sku_taxability, "sku", where=applies
    ).fillna({taxability_col: TAXABLE, "taxability_decision_path": BY_DEFAULT})
    mapped_sales = with_jurisdiction(
        classified, lookups.stays, device="device_id", day="sale_date"
    )
    sales_with_names = lookup_join(
        mapped_sales, lookups.jurisdiction_names, "jurisdiction_code"
    )
    sales_with_rates = lookup_join(
        with_rates(sales_with_names, lookups.rate_timeline, day="sale_date"),
        lookups.waived_rates,
        ["jurisdiction_code", "valid_from", "class_category"],
    )
    state_rate = F.col("state_rate") - coalesce_zero("waived_state_rate", RATE)
    local_rate = F.col("local_rate") - coalesce_zero("waived_local_rate", RATE)
    sales_with_effective_rates = sales_with_rates.withColumns(
        {
            "order_date": F.col("sale_date"),
            "filing_period": filing_period(
                "sale_date", lookups.settings.filing_frequency
            ),
            "eff_state_rate": due_rate(taxability_col, state_rate, to_state=True),
            "eff_local_rate": due_rate(taxability_col, local_rate, to_state=False),
        }
    ).withColumn(
        "eff_total_rate", (F.col("eff_state_rate") + F.col("eff_local_rate")).cast(RATE)
    )
    return with_backed_out_tax(sales_with_effective_rates, "eff_total_rate")
