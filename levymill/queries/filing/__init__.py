"""Queries for tax liabilities, tax returns and their supporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import __version__
from levymill.jobs import archive, publish
from levymill.jobs.refresh import refresh
from levymill.jobs.releases import Releases
from levymill.plans.books import Books
from levymill.reports import returns, summaries
from levymill.settings import FilingFrequency, Settings
from levymill.sinks.results import write_table
from levymill.storage import create_scratch_folder


def tax_owed_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the tax owed to each jurisdiction."""
    books = Books.open(spark, data_dir)
    return summaries.tax_owed(books.filing_fact, books.lookups.jurisdiction_names)


def filing_return(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    frequency: FilingFrequency = FilingFrequency.QUARTERLY,
) -> DataFrame:
    """Export tax return totals by period, jurisdiction and component as one CSV per period."""
    books = Books.open(spark, data_dir, Settings(filing_frequency=frequency))
    return publish.publish_return(books, out or create_scratch_folder(spark, "return"))


def return_form_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the tax return's numbered lines per jurisdiction and quarter for upload."""
    books = Books.open(spark, data_dir)
    return publish.publish_form_lines(
        books, out or create_scratch_folder(spark, "form")
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up taxable sales, exempt sales and tax by device, jurisdiction and grand total."""
    return summaries.device_rollup(Books.open(spark, data_dir).filing_fact)


def exempt_sales_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exempt and local-only sales by quarter, jurisdiction, class and applied rule."""
    return returns.exempt_schedule(Books.open(spark, data_dir).audit_fact)


def late_sales_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax returns that need amending because sales arrived after the filing deadline."""
    return returns.late_sales(Books.open(spark, data_dir).filing_fact)


def device_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by sales for each jurisdiction and quarter."""
    return summaries.top_devices(Books.open(spark, data_dir).filing_fact)


def quarter_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate quarter-over-quarter and year-over-year tax variance per jurisdiction."""
    return summaries.quarter_variance(Books.open(spark, data_dir).filing_fact)


def quarter_archive(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    version_tag: str = __version__,
) -> DataFrame:
    """Archive all quarters, re-archive the latest, and return totals read from the archive."""
    books = Books.open(spark, data_dir).frozen("stays", "component_rates")
    path = out or create_scratch_folder(spark, "archive")
    archived = archive.archive_quarters(books, path, version_tag)
    if quarter := archive.latest_quarter(archived):
        archived = archive.archive_quarters(books, path, version_tag, [quarter])
    return archive.archive_totals(archived)


def release_reproduction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    version_tag: str = __version__,
) -> DataFrame:
    """Snapshot each quarter as of sign-off, reproduce its tax, and reconcile it with current data.

    Undated sales are excluded from all releases; their count is written to ``undated_sales``.
    """
    books = Books.open(spark, data_dir).frozen("stays", "rate_timeline", "waived_rates")
    path = out or create_scratch_folder(spark, "releases")
    undated_count = books.exports.agg(
        F.count_if(F.isnull("sale_date")).alias("row_count")
    )
    write_table(undated_count, path, "undated_sales")
    releases = Releases(spark, path, version_tag)
    releases.freeze(books)
    return releases.explain(books)


def ordered_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the eight published tables in order, and return their control totals."""
    return refresh(spark, data_dir, out or create_scratch_folder(spark, "refresh"))
