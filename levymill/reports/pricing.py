"""Pricing anomaly reports: below-cost sales and unit price outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import tally, total
from levymill.functions.labels import first_matching_label
from levymill.functions.money import TOTAL, safe_divide, round_to_cents
from levymill.functions.text import is_blank
from levymill.operators.joins import lookup_join
from levymill.storage import materialize


def sku_margins(paid_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute sales, cost and margin per SKU. SKUs without a unit cost get null cost and margin."""
    sku_sales = paid_lines.groupBy("sku").agg(
        F.count("*").alias("line_count"),
        tally("qty").alias("units"),
        total("net_sales").alias("net_sales"),
    )
    return (
        lookup_join(sku_sales, catalog.select("sku", "unit_cost"), "sku")
        .withColumn(
            "total_cost", round_to_cents(F.col("units") * F.col("unit_cost"), TOTAL)
        )
        .withColumn("margin", (F.col("net_sales") - F.col("total_cost")).cast(TOTAL))
        .withColumn("margin_share", safe_divide("margin", "net_sales"))
        .withColumn("below_cost", F.col("margin") < 0)
    )


def find_price_outliers(
    paid_lines: DataFrame, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Find lines with a unit price above their SKU's median * ``factor`` or below median / ``factor``.

    The median is exact, using the lower middle value for an even count. It is computed from a
    histogram of each SKU's distinct prices, so high-volume SKUs do not skew the window partitions.
    """
    priced_lines = paid_lines.filter(
        ~is_blank("sku") & (F.col("qty") > 0) & (F.col("net_sales") > 0)
    ).withColumn("unit_price", round_to_cents(F.col("net_sales") / F.col("qty")))

    price = F.col("unit_price")
    median = F.col("median_price")
    sku_window = Window.partitionBy("sku")
    in_upper_half = F.col("lines_up_to") * 2 >= F.col("sku_lines")
    direction = first_matching_label(
        {"high": price > median * factor, "low": price * factor < median}
    )
    outlier_prices = (
        priced_lines.groupBy("sku", "unit_price")
        .count()
        .withColumn("lines_up_to", F.sum("count").over(sku_window.orderBy(price)))
        .withColumn("sku_lines", F.sum("count").over(sku_window))
        .withColumn(
            "median_price", F.min(F.when(in_upper_half, price)).over(sku_window)
        )
        .select(
            "sku",
            "unit_price",
            "median_price",
            "sku_lines",
            direction.alias("direction"),
        )
        .filter((F.col("sku_lines") >= min_lines) & F.col("direction").isNotNull())
    )
    flagged = lookup_join(
        priced_lines, materialize(outlier_prices), ["sku", "unit_price"], how="inner"
    )
    return flagged.select("line_id", *outlier_prices.columns)
