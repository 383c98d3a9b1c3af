"""Queries for line-level tax facts and corrections to the stored filing fact."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.jobs.fact_store import FactStore, RateCorrection
from levymill.jobs.publish import publish_audit_fact
from levymill.jobs.tax_run import TaxRun
from levymill.operators import tax
from levymill.plans.books import Books
from levymill.plans.facts import FLAT_COLUMNS
from levymill.sinks.results import write_tables
from levymill.storage import create_scratch_folder

SPECIAL_DISTRICT_CORRECTION = RateCorrection(
    "80104", "Special", Decimal("0.0025"), date(2025, 2, 15), date(2025, 8, 31)
)


def sales_tax_fact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the filing fact: paid lines with effective-dated rates and tax rounded once."""
    store = FactStore(spark, out or create_scratch_folder(spark, "fact"))
    return store.store(Books.open(spark, data_dir))


def fact_components(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return paid lines with one tax column per rate component.

    If ``out`` is set, also write the ``unmapped_skus`` and ``unmapped_devices`` tables there.
    """
    run = TaxRun(Books.open(spark, data_dir))
    if out:
        write_tables(
            out, unmapped_skus=run.unmapped_skus, unmapped_devices=run.unmapped_devices
        )
    return run.fact


def fact_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid line taxed at one combined rate, using a point-in-time lookup snapshot."""
    return Books.open(spark, data_dir).flat_fact.select(FLAT_COLUMNS)


def audit_fact_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the audit fact: tax backed out of vendor prices, with each taxability decision path."""
    return publish_audit_fact(
        Books.open(spark, data_dir), out or create_scratch_folder(spark, "audit")
    )


def join_effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each paid line to the rate rows in effect and calculate the tax for each rate."""
    return Books.open(spark, data_dir).rate_lines.select(
        "line_id",
        "jurisdiction_code",
        "txn_date",
        "net_sales",
        "component",
        "rate",
        "rate_effective_from",
        "rate_effective_to",
        "component_tax",
    )


def component_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each line's tax across its components in whole cents that sum to the line's tax."""
    books = Books.open(spark, data_dir)
    allocations = tax.allocate_line_tax(books.filing_fact, books.lookups.split_weights)
    return allocations.select("line_id", "component", "component_rate", "component_tax")


def rate_correction_restatement(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    correction: RateCorrection = SPECIAL_DISTRICT_CORRECTION,
) -> DataFrame:
    """Write the filing fact, apply a backdated rate, and report the impact per tax return."""
    books = Books.open(spark, data_dir)
    store = FactStore(spark, out or create_scratch_folder(spark, "restatement"))
    store.store(books)
    return store.restate_rates(books.tables[layouts.RATES], correction)


def exception_retax_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the filing fact, backfill missing classes from the catalog, and recompute their tax."""
    books = Books.open(spark, data_dir)
    store = FactStore(spark, out or create_scratch_folder(spark, "retax"))
    store.store(books)
    return store.repair_classes(books.lookups).select(
        "line_id",
        "product_class",
        "taxability",
        "applied_rate",
        "line_tax",
        "previous_tax",
        "is_repaired",
    )
