"""Queries that expose the input and output of each tax calculation step.

Use them to trace a suspect value back to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.money import MONEY, RATE, calculate_component_tax, coalesce_zero
from levymill.functions.taxability import LOCAL_ONLY, is_state, parse_taxability
from levymill.jobs.tax_run import TaxRun
from levymill.operators import placements, rates, tax
from levymill.operators.joins import lookup_join
from levymill.operators.sku_classes import sku_classes
from levymill.plans.books import Books
from levymill.plans.facts import FLAT_COLUMNS, SNAPSHOT_DAY
from levymill.reports import summaries
from levymill.sinks.exports import write_csv
from levymill.sources.csv_files import read_export
from levymill.storage import create_scratch_folder


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed transaction date."""
    return Books.open(spark, data_dir).lines.select(
        "line_id", "raw_txn_date", "txn_date"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed amount."""
    lines = Books.open(spark, data_dir).lines
    return lines.select("line_id", "raw_net_sales", "net_sales", "amount_ok")


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that pass the payment-status filter, with their status."""
    return Books.open(spark, data_dir).paid_lines.select(
        "line_id", "txn_status", "net_sales"
    )


def taxability_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw taxability value in the SKU sheet with its parsed value and row count."""
    tax_classes = Books.open(spark, data_dir).tables[layouts.TAX_CLASSES]
    return tax_classes.groupBy("assumed_taxability").agg(
        parse_taxability("assumed_taxability").alias("taxability"),
        F.count("*").alias("row_count"),
    )


def class_key_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat calculation's SKU lookup, keyed by the legacy ``class_key`` column."""
    return sku_classes(
        Books.open(spark, data_dir).tables[layouts.TAX_CLASSES], key="class_key"
    )


def zip_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placements with no jurisdiction code and the code resolved from their ZIP, if any."""
    tables = Books.open(spark, data_dir).tables
    missing_code = tables[layouts.MACHINE_MAP].filter(
        F.col("jurisdiction_code").isNull()
    )
    return placements.with_zip_fallback(
        missing_code, tables[layouts.JURISDICTIONS]
    ).select("device_number", "zip", "effective_from", "effective_to", "named_code")


def join_machine_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line's jurisdiction and ZIP from the machine map as of the snapshot date."""
    fact = Books.open(spark, data_dir).flat_fact
    return fact.select("line_id", "device_number", "jurisdiction_code", "zip")


def combined_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jurisdiction's combined rate and device count as of the snapshot date."""
    tables = Books.open(spark, data_dir).tables
    device_counts = (
        placements.get_placements_as_of(tables[layouts.MACHINE_MAP], SNAPSHOT_DAY)
        .groupBy("jurisdiction_code")
        .agg(F.count("*").alias("device_count"))
    )
    combined_rates = rates.get_rates_as_of(tables[layouts.RATES], SNAPSHOT_DAY)
    joined = lookup_join(combined_rates, device_counts, "jurisdiction_code").fillna(
        {"device_count": 0}
    )
    return joined.select(*device_counts.columns, "local_rate", "combined_rate")


def join_combined_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line's combined rate, or zero if its jurisdiction has no rate."""
    fact = Books.open(spark, data_dir).flat_fact
    return fact.select("line_id", "jurisdiction_code", "combined_rate")


def effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line's rate before and after applying its taxability."""
    fact = Books.open(spark, data_dir).flat_fact
    return fact.select("line_id", "taxability", "combined_rate", "applied_rate")


def line_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line's tax before and after half-even rounding to cents."""
    unrounded_tax = (F.col("net_sales") * F.col("applied_rate")).alias("unrounded_tax")
    fact = Books.open(spark, data_dir).filing_fact
    return fact.select(
        "line_id", "net_sales", "applied_rate", unrounded_tax, "line_tax"
    )


def effective_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate rows with sales in their effective range, with first and last sale dates."""
    return (
        Books.open(spark, data_dir)
        .rate_lines.groupBy(*layouts.RATES.columns)
        .agg(
            F.count("*").alias("line_count"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )


def component_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tax before exemptions per paid line and rate row, to four decimal places."""
    full_tax = calculate_component_tax("net_sales", coalesce_zero("rate", RATE)).alias(
        "full_tax"
    )
    lines = Books.open(spark, data_dir).rate_lines
    return lines.select(
        "line_id", "taxability", "component", "net_sales", "rate", full_tax
    )


def state_exemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exempted state tax for each local-only line."""
    is_exempt = (F.col("taxability") == LOCAL_ONLY) & is_state("component")
    lines = component_tax(spark, data_dir).filter(is_exempt)
    return lines.select(
        "line_id", "net_sales", "rate", F.col("full_tax").alias("spared_tax")
    )


def collapse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate long-format rate rows to one row per line to avoid double-counting sales."""
    return (
        Books.open(spark, data_dir)
        .rate_lines.groupBy("line_id", "txn_date", "jurisdiction_code", "net_sales")
        .agg(
            F.count("*").alias("rate_rows"),
            F.sum("component_tax").alias("unrounded_tax"),
        )
    )


def pivot_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the component columns by explicitly expanding each line by rate and pivoting."""
    books = Books.open(spark, data_dir)
    expanded = tax.expand_by_rate(
        books.mapped_lines, books.tables[layouts.RATES], how="left"
    )
    return tax.pivot_components(expanded, ["line_id"])


def tax_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's total tax and the sum of its separately rounded components."""
    component_sum = (
        sum(map(F.col, tax.COMPONENT_TAX_COLUMNS)).cast(MONEY).alias("sum_of_parts")
    )
    return Books.open(spark, data_dir).component_fact.select(
        "line_id", "tax_total", component_sum
    )


def tax_in_backout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor row's tax-inclusive price split into net sales and tax."""
    return Books.open(spark, data_dir).audit_fact.select(
        "device_id",
        "sold_at",
        "sku",
        "gross",
        "eff_total_rate",
        "true_sales",
        "sales_tax_computed",
    )


def summary_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flat fact totals per jurisdiction, excluding lines with no jurisdiction."""
    return summaries.mapped_summary(Books.open(spark, data_dir).flat_fact)


def summary_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return component fact totals per jurisdiction, with a row for lines with no jurisdiction."""
    return TaxRun(Books.open(spark, data_dir)).summary


def csv_sink(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the flat fact, including descriptions, to CSV and read it back."""
    fact = Books.open(spark, data_dir).flat_fact.select(FLAT_COLUMNS)
    path = write_csv(fact, out or create_scratch_folder(spark, "export"), "flat_fact")
    return read_export(spark, path, fact.schema)
