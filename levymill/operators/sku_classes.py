"""The manually maintained sheet that maps each SKU to its product class and taxability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import single_distinct_value
from levymill.functions.taxability import TAXABLE, parse_taxability
from levymill.functions.text import trimmed_or_null
from levymill.operators.joins import lookup_join

MATCHED = "matched"
CONFLICT = "conflict"
UNKNOWN = "unknown"


def sku_classes(sheet: DataFrame, key: str = "sku") -> DataFrame:
    """Deduplicate the sheet to one row per SKU, so that joining it cannot fan out sales.

    A SKU with conflicting rows is marked ``conflict``: it gets no class and is fully taxable.
    ``key`` is the name of the sheet's SKU column.
    """
    deduplicated = (
        sheet.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("sku"))
        .agg(
            single_distinct_value(
                F.struct("product_class", "assumed_taxability")
            ).alias("entry")
        )
    )
    return deduplicated.select(
        "sku",
        F.when(F.col("entry").isNull(), CONFLICT)
        .otherwise(MATCHED)
        .alias("match_status"),
        trimmed_or_null("entry.product_class").alias("product_class"),
        parse_taxability("entry.assumed_taxability").alias("taxability"),
    )


def with_tax_class(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``match_status``, ``product_class`` and ``taxability``. Keep unknown SKUs as taxable."""
    return lookup_join(lines, classes, "sku").fillna(
        {"match_status": UNKNOWN, "taxability": TAXABLE}
    )
