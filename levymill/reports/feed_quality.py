"""Data quality checks for sales feeds and their source files."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import tally, total
from levymill.functions.gtin import canonical_gtin, has_valid_check_digit
from levymill.functions.labels import first_matching_label
from levymill.functions.money import safe_divide
from levymill.functions.periods import filing_period
from levymill.functions.text import normalize_key, trim, trimmed_or_null
from levymill.layouts import TEXT, Layout
from levymill.operators.columns import find_missing_columns
from levymill.operators.joins import lookup_join
from levymill.sources.imports import build_header_mapping, clean_column_map
from levymill.sources.tables import Tables
from levymill.storage import materialize


def status_audit(lines: DataFrame) -> DataFrame:
    """Summarize lines kept and dropped by the payment-status filter, per quarter and status."""
    status_totals = lines.groupBy(
        filing_period("txn_date").alias("filing_period"),
        F.upper(trimmed_or_null("txn_status")).alias("txn_status"),
        F.col("is_paid").alias("is_kept"),
    ).agg(F.count("*").alias("line_count"), total("net_sales").alias("net_sales"))
    period_lines = F.sum("line_count").over(Window.partitionBy("filing_period"))
    return status_totals.withColumn(
        "line_share", safe_divide("line_count", period_lines)
    )


def count_blanks(df: DataFrame, table_name: str) -> DataFrame:
    """Count null and blank values in each column in a single scan."""
    column_stats = []
    for field in df.schema:
        value = df[f"`{field.name}`"]
        is_blank = trim(value) == "" if field.dataType == TEXT else F.lit(False)
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_if(is_blank).alias("blank_count"),
            )
        )
    filled_count = F.col("row_count") - F.col("null_count") - F.col("blank_count")
    return (
        df.agg(F.array(*column_stats).alias("columns"))
        .select(F.lit(table_name).alias("table_name"), F.inline("columns"))
        .withColumn("filled_share", safe_divide(filled_count, "row_count"))
    )


def blank_audit(tables: Tables, layouts: Iterable[Layout]) -> DataFrame:
    """Run ``count_blanks`` on each input table with its stored schema and union the results."""
    counts = [count_blanks(tables.as_stored(layout), layout.name) for layout in layouts]
    return reduce(DataFrame.unionByName, counts)


def input_findings(
    blank_counts: DataFrame, tables: Tables, layouts: Iterable[Layout]
) -> DataFrame:
    """Report missing required columns as errors and null or blank values as warnings."""
    missing_count = F.col("null_count") + F.col("blank_count")
    warnings = blank_counts.filter(missing_count > 0).select(
        "table_name",
        "column_name",
        F.lit("warning").alias("severity"),
        F.format_string(
            "%d of %d cells are null or blank", missing_count, "row_count"
        ).alias("finding"),
    )
    errors = [
        (layout.name, column, "error", "required column is missing")
        for layout in layouts
        for column in find_missing_columns(tables.as_stored(layout).columns, layout)
    ]
    if not errors:
        return warnings
    return blank_counts.sparkSession.createDataFrame(
        errors, warnings.schema
    ).unionByName(warnings)


def barcode_audit(exports: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Validate each scanned SKU-barcode pair and compare it against all catalog GTINs."""
    scanned = (
        exports.groupBy("sku", "gtin")
        .agg(F.count("*").alias("row_count"))
        .withColumn("canonical_gtin", canonical_gtin("gtin"))
    )
    catalog_gtins = catalog_entries.select(
        "sku", canonical_gtin("gtin").alias("canonical_gtin")
    ).dropna()
    sku_gtins = catalog_gtins.distinct().withColumn("is_own", F.lit(True))
    known_gtins = (
        catalog_gtins.select("canonical_gtin")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    joined = lookup_join(
        scanned, sku_gtins, ["sku", "canonical_gtin"], spread_by=["gtin"]
    )
    joined = lookup_join(
        joined, known_gtins, "canonical_gtin", spread_by=["sku", "gtin"]
    )
    finding = first_matching_label(
        {
            "MISSING": trimmed_or_null("gtin").isNull(),
            "MALFORMED": F.col("canonical_gtin").isNull(),
            "BAD_CHECK_DIGIT": ~has_valid_check_digit("canonical_gtin"),
            "MATCH": F.col("is_own"),
            "OTHER_SKU": F.col("is_known"),
        },
        otherwise="UNKNOWN",
    )
    return joined.select(
        "sku", "gtin", "canonical_gtin", finding.alias("finding"), "row_count"
    )


def find_export_issues(exports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count normalized rows with missing or inconsistent dates, prices or class per vendor file."""
    price = F.col("extended_price")
    conditions = {
        "no_date": F.col("sale_date").isNull(),
        "date_mismatch": F.col("order_date") != F.col("sale_date"),
        "no_amount": price.isNull(),
        "price_mismatch": price != F.col("qty") * F.col("unit_price"),
        "excess_discount": F.abs("discount") > F.abs(price),
        "class_mismatch": normalize_key("class_label_raw") != F.col("catalog_class"),
    }
    catalog_classes = catalog.select(
        "sku", normalize_key("product_class").alias("catalog_class")
    )
    return (
        lookup_join(exports, catalog_classes, "sku")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.count_if(reduce(or_, conditions.values())).alias("faulty_rows"),
        )
    )


def header_drift(pages: DataFrame, column_map: DataFrame) -> DataFrame:
    """Report each vendor header's mapping status and the target columns missing from files.

    Files are first grouped by header row, which has low cardinality.
    """
    distinct_headers = materialize(
        pages.filter(F.col("problem").isNull())
        .groupBy("header")
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )
    target = F.col("target_header")
    mapping = build_header_mapping(column_map).select(
        F.col("raw_header").alias("header_name"),
        target,
        F.when(target.isNull(), "ambiguous").otherwise("mapped").alias("finding"),
    )
    observed_headers = (
        distinct_headers.withColumn(
            "header_name", F.explode(F.array_distinct("header"))
        )
        .filter(F.col("header_name") != "")
        .join(mapping, "header_name", "left")
        .fillna({"finding": "unmapped"})
    )
    # The targets are the column names of one table, so they fit in a single array.
    targets = clean_column_map(column_map).agg(F.collect_set(target)).scalar()
    mapped_targets = observed_headers.select("header", target.alias("header_name"))
    missing_targets = (
        distinct_headers.withColumn("header_name", targets)
        .withColumn("header_name", F.explode("header_name"))
        .join(mapped_targets, ["header", "header_name"], "left_anti")
        .withColumn("finding", F.lit("missing"))
    )
    return (
        observed_headers.unionByName(missing_targets, allowMissingColumns=True)
        .groupBy("finding", "header_name", target)
        .agg(
            tally("file_count").alias("file_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
