"""Queries over the import folder's files, read from the ``import_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.jobs.loads import scan_workbooks
from levymill.jobs.workbook_run import run_workbooks
from levymill.plans.books import Books
from levymill.reports.feed_quality import header_drift
from levymill.sinks.results import write_table
from levymill.sources import imports, workbooks
from levymill.sources.import_folder import DEVICE_EXPORT_FILE, filter_files_by_kind
from levymill.storage import create_scratch_folder


def import_manifest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a manifest of each file's type, read status and record count."""
    manifest = imports.import_manifest(Books.open(spark, data_dir).files)
    return write_table(
        manifest, out or create_scratch_folder(spark, "manifest"), "import_manifest"
    )


def workbook_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract all cells from every workbook. Corrupt workbooks are listed in a separate table."""
    return scan_workbooks(
        Books.open(spark, data_dir).files, out or create_scratch_folder(spark, "scan")
    )


def workbook_sheet_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the source sheet for each of the four inputs in every workbook."""
    return workbooks.resolve_input_sheets(Books.open(spark, data_dir).files)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendor headers the column map covers and which columns the files are missing."""
    books = Books.open(spark, data_dir)
    pages = imports.parse_data_pages(
        filter_files_by_kind(books.files, DEVICE_EXPORT_FILE)
    )
    return header_drift(pages, books.tables[layouts.COLUMN_MAP])


def workbook_tax_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Calculate and export tax for each self-contained workbook, and summarize by jurisdiction."""
    files = Books.open(spark, data_dir).files
    return run_workbooks(files, out or create_scratch_folder(spark, "workbooks"))
