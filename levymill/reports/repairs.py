"""Suggested corrections for malformed keys and amounts. These are never applied to fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import single_distinct_value, total
from levymill.functions.money import calculate_tax
from levymill.functions.parsing import parse_decimal
from levymill.functions.text import normalize_key, trim
from levymill.operators.joins import lookup_join, union_by_name
from levymill.reports.returns import RETURN_KEY

# Regex replacements that normalize spreadsheet-formatted amounts, applied in order: dollar signs,
# parentheses for negative amounts, decimal commas and thousands separators.
AMOUNT_CLEANUP_PATTERNS = (
    (r"\$", ""),
    (r"\A\((\d.*)\)\z", "-$1"),
    (r"\A([+-]?\d+),(\d\d?)\z", "$1.$2"),
    (r"(\d),(?=\d{3}\b)", "$1"),
)


def _key_struct(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("key_kind"), F.col(column).alias("as_written"))


def suggest_key_repairs(
    paid_lines: DataFrame, sku_sheet: DataFrame, machine_map: DataFrame
) -> DataFrame:
    """Suggest fixes for unknown SKUs and devices that match exactly one key after normalization.

    Matching ignores case, padding and leading zeros. Spreadsheets introduce these differences, so
    only the export needs to be corrected.
    """
    normalized_key = F.regexp_replace(normalize_key("as_written"), r"\A0+", "").alias(
        "loose_key"
    )
    known_keys = (
        union_by_name(
            sku_sheet.select(F.inline(F.array(_key_struct("sku", "sku")))),
            machine_map.select(
                F.inline(F.array(_key_struct("device", "device_number")))
            ),
        )
        .groupBy("key_kind", normalized_key)
        .agg(single_distinct_value("as_written").alias("suggested_key"))
    )
    sales_by_key = (
        paid_lines.select(
            F.inline(
                F.array(
                    _key_struct("sku", "sku"), _key_struct("device", "device_number")
                )
            ),
            "net_sales",
        )
        .groupBy("key_kind", "as_written")
        .agg(
            normalized_key,
            F.count("*").alias("line_count"),
            total("net_sales").alias("net_sales"),
        )
    )
    return (
        lookup_join(sales_by_key, known_keys, ["key_kind", "loose_key"], how="inner")
        .filter(F.col("suggested_key") != F.col("as_written"))
        .select("key_kind", "as_written", "suggested_key", "line_count", "net_sales")
    )


def unreadable_amounts(filing_fact: DataFrame) -> DataFrame:
    """Count lines with unparseable amounts (taxed as zero) and estimate missed tax per return."""
    amount_text = trim("raw_net_sales")
    for pattern, replacement in AMOUNT_CLEANUP_PATTERNS:
        amount_text = F.regexp_replace(amount_text, pattern, replacement)
    return (
        filing_fact.filter(~F.col("amount_ok"))
        .withColumn("likely_amount", parse_decimal(amount_text))
        .groupBy(*RETURN_KEY)
        .agg(
            F.count("*").alias("unreadable_lines"),
            F.count("likely_amount").alias("recovered_lines"),
            total("likely_amount").alias("recovered_sales"),
            total(calculate_tax("likely_amount", "applied_rate")).alias("missed_tax"),
        )
    )
