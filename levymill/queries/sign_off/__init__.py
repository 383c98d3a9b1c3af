"""Reconciliations and checks to run before signing off a tax return."""

import logging

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.jobs.publish import publish_acceptance
from levymill.plans.books import Books
from levymill.reports import estimates, reconciliation, returns, sign_off
from levymill.storage import create_scratch_folder

log = logging.getLogger(__name__)


def acceptance_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and return the full sign-off checklist, logging whether it passed."""
    books = Books.open(spark, data_dir)
    report, passed = publish_acceptance(
        books, out or create_scratch_folder(spark, "acceptance")
    )
    log.info("The build %s sign-off", "passes" if passed else "fails")
    return report


def filing_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed tax against filed returns with a two-cent tolerance."""
    books = Books.open(spark, data_dir)
    return reconciliation.filing_parity(
        books.audit_fact, books.tables[layouts.FILED_RETURNS]
    )


def filing_parity_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed and filed tax per device to locate a jurisdiction's variance."""
    books = Books.open(spark, data_dir)
    return reconciliation.filing_parity(
        books.audit_fact,
        books.tables[layouts.FILED_RETURNS],
        [*returns.RETURN_KEY, "device_number"],
    )


def sentinel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sentinel jurisdictions against their expected rates for each quarter."""
    books = Books.open(spark, data_dir)
    totals_by_rate = sign_off.aggregate_by_rate(books.filing_fact)
    return sign_off.sentinel_audit(totals_by_rate, books.lookups.rate_timeline)


def golden_scenario_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check golden product scenarios on sentinel jurisdiction sales in the sign-off quarter."""
    books = Books.open(spark, data_dir)
    return sign_off.scenario_audit(books.audit_fact, books.lookups.catalog)


def collected_vs_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collected tax with computed tax per device and month."""
    return reconciliation.collected_vs_computed(Books.open(spark, data_dir).audit_fact)


def flat_vs_component_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines where the flat and component tax calculations differ, with the cause."""
    books = Books.open(spark, data_dir)
    return reconciliation.flat_vs_component(books.paid_lines, books.lookups)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order feed against the vendor export per device and day."""
    books = Books.open(spark, data_dir)
    return reconciliation.reconcile_feeds(books.paid_lines, books.exports)


def return_rounding_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tax rounded per line with tax computed on period totals."""
    return returns.rounding_tieout(Books.open(spark, data_dir).filing_fact)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 25 taxed lines per quarter and jurisdiction."""
    books = Books.open(spark, data_dir)
    return estimates.draw_audit_sample(books.placed_lines, books.lookups)
