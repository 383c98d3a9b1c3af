"""Exception reports for sales that failed mapping or parsing but remain in the fact tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import total
from levymill.functions.labels import explode_matching_labels
from levymill.functions.text import clean_description
from levymill.operators.catalog import (
    EXCEPTION_PENDING,
    NO_CLASS,
    NO_POLICY,
    get_sku_gtins,
)
from levymill.operators.joins import lookup_join
from levymill.operators.policy import BY_DEFAULT
from levymill.operators.rates import with_rates
from levymill.operators.sku_classes import MATCHED, with_tax_class

NO_JURISDICTION = "NO_JURISDICTION"
NO_RATE = "NO_RATE"
BAD_DATE = "BAD_DATE"
BAD_AMOUNT = "BAD_AMOUNT"


def _affected_sales_aggs() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        total("net_sales").alias("net_sales"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    ]


def unmapped_skus(paid_lines: DataFrame, sku_classes: DataFrame) -> DataFrame:
    """Summarize sales of SKUs whose product class is unknown, conflicting or blank."""
    sku_sales = paid_lines.groupBy("sku").agg(*_affected_sales_aggs())
    status = F.col("match_status")
    reason = F.when(status == MATCHED, "blank_class").otherwise(status)
    return (
        with_tax_class(sku_sales, sku_classes)
        .filter(F.col("product_class").isNull())
        .select("sku", reason.alias("reason"), *sku_sales.columns[1:])
    )


def unmapped_devices(placed_lines: DataFrame) -> DataFrame:
    """Summarize sales with no resolved jurisdiction by device and reason."""
    return (
        placed_lines.filter(F.col("jurisdiction_code").isNull())
        .groupBy("device_number", F.col("resolved_by").alias("reason"))
        .agg(*_affected_sales_aggs())
    )


def _class_error_conditions() -> dict[str, Column]:
    return {NO_CLASS: F.col("product_class").isNull()}


def _product_error_conditions() -> dict[str, Column]:
    return {**_class_error_conditions(), EXCEPTION_PENDING: F.col("gtin").isNull()}


def _jurisdiction_and_date_error_conditions(date_col: str) -> dict[str, Column]:
    has_jurisdiction = F.col("jurisdiction_code").isNotNull()
    has_date = F.col(date_col).isNotNull()
    return {
        NO_JURISDICTION: ~has_jurisdiction,
        NO_RATE: has_jurisdiction & has_date & ~F.col("has_rate"),
        BAD_DATE: ~has_date,
    }


def _sale_error_conditions() -> dict[str, Column]:
    return {
        **_jurisdiction_and_date_error_conditions("txn_date"),
        BAD_AMOUNT: ~F.col("amount_ok"),
    }


def _explode_errors(
    lines: DataFrame, product_conditions: dict[str, Column]
) -> DataFrame:
    """Return one row per line and error, with its ``reason`` and raw ``offending_value``."""
    conditions = product_conditions | _sale_error_conditions()
    column_by_reason = {
        NO_CLASS: "sku",
        EXCEPTION_PENDING: "sku",
        NO_JURISDICTION: "device_number",
        NO_RATE: "jurisdiction_code",
        BAD_DATE: "raw_txn_date",
        BAD_AMOUNT: "raw_net_sales",
    }
    offending_value = F.coalesce(
        *[
            F.when(F.col("reason") == reason, F.col(name))
            for reason, name in column_by_reason.items()
        ]
    )
    return lines.withColumn("reason", explode_matching_labels(conditions)).withColumn(
        "offending_value", offending_value
    )


def line_exceptions(filing_fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per line and error, with the raw value that caused it."""
    errors = _explode_errors(
        lookup_join(filing_fact, get_sku_gtins(catalog), "sku"),
        _product_error_conditions(),
    )
    return errors.select(
        "line_id", "reason", "offending_value", "net_sales", "source_file"
    )


def clear_parsed_raw_values(lines: DataFrame) -> DataFrame:
    """Null out raw dates and amounts that parsed successfully to reduce storage size."""
    return lines.withColumns(
        {
            "raw_txn_date": F.when(F.isnull("txn_date"), F.col("raw_txn_date")),
            "raw_net_sales": F.when(~F.col("amount_ok"), F.col("raw_net_sales")),
        }
    )


def has_error() -> Column:
    """Return whether ``find_line_exceptions`` reports a taxed line.

    This is true for every line with an unmapped key.
    """
    return reduce(or_, (_class_error_conditions() | _sale_error_conditions()).values())


def find_line_exceptions(fact: DataFrame) -> DataFrame:
    """Find taxed lines with an invalid date or amount, or no class, jurisdiction or rate.

    Returns one row per line and error.
    """
    sale_cols = [
        "line_id",
        "source_file",
        "txn_date",
        "device_number",
        "sku",
        "net_sales",
    ]
    errors = _explode_errors(fact, _class_error_conditions())
    return errors.select("reason", "offending_value", *sale_cols)


def find_uncovered_audit_rows(audit_fact: DataFrame) -> DataFrame:
    """Return audit rows with no policy, rate or amount, once per reason."""
    conditions = {
        NO_POLICY: F.col("taxability_decision_path") == BY_DEFAULT,
        **_jurisdiction_and_date_error_conditions("order_date"),
        BAD_AMOUNT: F.isnull("extended_price"),
    }
    return audit_fact.select(explode_matching_labels(conditions).alias("reason"), "*")


def find_audit_row_exceptions(
    audit_rows: DataFrame, rate_timeline: DataFrame
) -> DataFrame:
    """Return published audit rows missing a date, class, jurisdiction or rate, once per reason."""
    conditions = {
        NO_CLASS: F.col("class_category").isNull(),
        **_jurisdiction_and_date_error_conditions("order_date"),
    }
    rows_with_rates = with_rates(audit_rows, rate_timeline, day="order_date")
    return rows_with_rates.select(
        explode_matching_labels(conditions).alias("reason"), *audit_rows.columns
    )


def unmatched_descriptions(
    classified_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Summarize sales missing a class or GTIN by cleaned description.

    Only a missing class is critical.
    """
    return (
        lookup_join(classified_lines, get_sku_gtins(catalog), "sku")
        .withColumn("reason", explode_matching_labels(_product_error_conditions()))
        .groupBy(clean_description("product_desc").alias("description"), "reason")
        .agg(
            (F.col("reason") == NO_CLASS).alias("is_critical"),
            F.count("*").alias("line_count"),
            F.count_distinct("sku").alias("sku_count"),
            total("net_sales").alias("net_sales"),
        )
    )


def get_unclassified_descriptions(classified_lines: DataFrame) -> DataFrame:
    """Return the cleaned ``description`` of each line with no product class, dropping nulls."""
    unclassified = classified_lines.filter(F.col("product_class").isNull())
    return unclassified.select(
        clean_description("product_desc").alias("description")
    ).dropna()
