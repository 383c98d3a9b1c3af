"""Normalization and data quality queries for the two sales feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import layouts
from levymill.operators.orders import filter_by_sale_date
from levymill.operators.placements import build_device_intervals
from levymill.plans.books import Books
from levymill.reports import completeness, feed_quality, pricing, repairs
from levymill.sinks.results import write_table
from levymill.storage import create_scratch_folder

AUDITED_INPUTS = (
    layouts.ORDERS,
    layouts.DEVICE_EXPORTS,
    layouts.TAX_CLASSES,
    layouts.MACHINE_MAP,
    layouts.RATES,
    layouts.COLUMN_MAP,
)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and amount of every order line and flag paid lines."""
    return Books.open(spark, data_dir).lines.select(
        "line_id",
        "txn_date",
        "device_number",
        "sku",
        "product_desc",
        "qty",
        "net_sales",
        "amount_ok",
        "is_paid",
    )


def status_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines included and excluded by the payment-status filter per quarter."""
    return feed_quality.status_audit(Books.open(spark, data_dir).lines)


def local_date_filter(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Filter vendor rows to a date range by local sale date.

    Rows without any date are excluded; their count is written to ``undated_rows``.
    """
    exports = Books.open(spark, data_dir).exports
    undated = exports.filter(F.col("sold_at").isNull() & F.col("order_date").isNull())
    undated_count = undated.agg(F.count("*").alias("row_count"))
    write_table(
        undated_count, out or create_scratch_folder(spark, "period"), "undated_rows"
    )
    return filter_by_sale_date(exports, start_date, end_date).select(
        "device_id",
        "sku",
        "sold_at",
        "sold_local",
        "sale_date",
        (F.col("order_date") != F.col("sale_date"))
        .eqNullSafe(True)
        .alias("date_differs"),
        "qty",
        "extended_price",
        "source_file",
    )


def blank_value_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an audit of null and blank values in every column of the main inputs.

    Also write ``input_findings``: missing required columns as errors, and blanks as warnings.
    """
    tables = Books.open(spark, data_dir).tables
    out = out or create_scratch_folder(spark, "blanks")
    audit = write_table(
        feed_quality.blank_audit(tables, AUDITED_INPUTS), out, "blank_value_audit"
    )
    write_table(
        feed_quality.input_findings(audit, tables, AUDITED_INPUTS),
        out,
        "input_findings",
    )
    return audit


def gtin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the barcodes in the vendor export and compare them with the catalog."""
    tables = Books.open(spark, data_dir).tables
    return feed_quality.barcode_audit(
        tables[layouts.DEVICE_EXPORTS], tables[layouts.CATALOG]
    )


def export_row_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with inconsistent dates, prices or class labels per vendor file."""
    books = Books.open(spark, data_dir)
    return feed_quality.find_export_issues(books.exports, books.lookups.catalog)


def margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's sales with its unit cost and flag SKUs sold below cost."""
    books = Books.open(spark, data_dir)
    return pricing.sku_margins(books.paid_lines, books.lookups.catalog)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid lines priced far from their SKU's median, e.g. due to a misplaced decimal point."""
    return pricing.find_price_outliers(Books.open(spark, data_dir).paid_lines)


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order files that fully or mostly duplicate an earlier file and would be taxed twice."""
    return completeness.find_resent_files(Books.open(spark, data_dir).orders)


def resent_file_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the tax on each return that comes from duplicate files."""
    books = Books.open(spark, data_dir)
    return completeness.resent_exposure(books.filing_fact, books.orders)


def unreadable_amount_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate tax underreported per return because amounts like ``$1.50`` were parsed as zero."""
    return repairs.unreadable_amounts(Books.open(spark, data_dir).filing_fact)


def device_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two weeks or more in which a deployed device reported no sales."""
    books = Books.open(spark, data_dir)
    return completeness.find_reporting_gaps(
        books.lines, build_device_intervals(books.tables[layouts.MACHINE_MAP])
    )
