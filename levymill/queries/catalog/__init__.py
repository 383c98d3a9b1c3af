"""Queries for maintaining the product catalog and resolving ambiguous or unclassified SKUs."""

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.jobs.catalog_merge import rebuild_catalog
from levymill.jobs.publish import publish_class_suggestions
from levymill.operators.catalog import with_catalog_class
from levymill.plans.books import Books
from levymill.reports import exceptions, products
from levymill.storage import create_scratch_folder


def catalog_refresh_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the distributor's refresh into the stored master catalog and return the result."""
    entries = Books.open(spark, data_dir).tables[layouts.CATALOG]
    return rebuild_catalog(entries, out or create_scratch_folder(spark, "catalog"))


def sku_gtin_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join paid lines to the catalog by SKU for their GTIN and class, then to the class policy."""
    books = Books.open(spark, data_dir)
    lines = with_catalog_class(
        books.paid_lines, books.lookups.catalog, books.lookups.class_policy
    )
    return lines.select(
        "line_id",
        "sku",
        "gtin",
        "class_category",
        "taxability",
        "rule_code",
        "mapping_status",
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs by shared GTINs and flag clusters with inconsistent taxability."""
    books = Books.open(spark, data_dir)
    return products.build_identity_clusters(
        books.tables[layouts.CATALOG], books.lookups.sku_taxability
    )


def sku_successor_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded SKU to the final successor in its replacement chain."""
    return products.resolve_successors(Books.open(spark, data_dir).lookups.catalog)


def description_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unclassified sales descriptions to catalog SKUs within an edit distance of 2."""
    books = Books.open(spark, data_dir)
    descriptions = exceptions.get_unclassified_descriptions(books.classed_lines)
    return products.suggest_skus(descriptions, books.lookups.catalog)


def class_suggestion_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict classes for unclassified SKUs and write them with the model's accuracy for review."""
    books = Books.open(spark, data_dir)
    return publish_class_suggestions(
        books, out or create_scratch_folder(spark, "suggestions")
    )
