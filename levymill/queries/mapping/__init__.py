"""Queries that map order lines to product classes and jurisdictions and report unmapped lines."""

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.jobs.publish import publish_exceptions
from levymill.operators import placements
from levymill.operators.sku_classes import with_tax_class
from levymill.plans.books import Books
from levymill.reports import coverage, exceptions, lookup_quality, repairs
from levymill.storage import create_scratch_folder


def join_tax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the SKU sheet for its product class and taxability."""
    books = Books.open(spark, data_dir)
    return with_tax_class(books.lines, books.lookups.sku_classes).select(
        "line_id", "sku", "match_status", "product_class", "taxability"
    )


def device_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's device jurisdiction as of the sale date, and how it was resolved."""
    books = Books.open(spark, data_dir)
    return placements.with_jurisdiction(books.lines, books.lookups.stays).select(
        "line_id", "device_number", "txn_date", "jurisdiction_code", "resolved_by"
    )


def placement_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the machine map to a history of disjoint placement intervals per device."""
    return placements.placement_timeline(Books.open(spark, data_dir).lookups.stays)


def unmapped_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SKUs sold without a tax class, with the affected sales."""
    books = Books.open(spark, data_dir)
    return exceptions.unmapped_skus(books.paid_lines, books.lookups.sku_classes)


def unmapped_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices whose sales could not be mapped to a jurisdiction, with the reason."""
    return exceptions.unmapped_devices(Books.open(spark, data_dir).placed_lines)


def mapping_exceptions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one exception per paid line and issue, so that no default is applied silently."""
    return publish_exceptions(
        Books.open(spark, data_dir), out or create_scratch_folder(spark, "faults")
    )


def unmatched_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales without a class or GTIN by product description."""
    books = Books.open(spark, data_dir)
    return exceptions.unmatched_descriptions(books.classed_lines, books.lookups.catalog)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class, jurisdiction and rate coverage with the 99% threshold."""
    return coverage.coverage_summary(Books.open(spark, data_dir).filing_fact)


def coverage_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize unmapped SKUs to reach the 99% coverage threshold with the fewest fixes."""
    books = Books.open(spark, data_dir)
    return coverage.coverage_worklist(books.paid_lines, books.lookups.sku_classes)


def zip_fallback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each tax return depends on the ZIP fallback."""
    return coverage.zip_fallback_impact(Books.open(spark, data_dir).filing_fact)


def machine_map_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping or invalid placements and ZIP codes that conflict with the jurisdiction."""
    tables = Books.open(spark, data_dir).tables
    return lookup_quality.find_placement_issues(
        tables[layouts.MACHINE_MAP], tables[layouts.JURISDICTIONS]
    )


def sku_class_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the SKU sheet for internal consistency and against the catalog and policy."""
    books = Books.open(spark, data_dir)
    return lookup_quality.find_sku_sheet_issues(
        books.tables[layouts.TAX_CLASSES], books.lookups.sku_taxability
    )


def key_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unknown SKUs and devices to known keys that differ only in case, padding or zeros."""
    books = Books.open(spark, data_dir)
    return repairs.suggest_key_repairs(
        books.paid_lines,
        books.tables[layouts.TAX_CLASSES],
        books.tables[layouts.MACHINE_MAP],
    )
