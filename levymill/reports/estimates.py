"""Approximate aggregates from mergeable sketches, and reproducible audit sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import tally
from levymill.functions.money import safe_divide
from levymill.functions.periods import filing_period
from levymill.operators.sku_classes import with_tax_class
from levymill.plans.facts import filing_fact
from levymill.plans.lookups import Lookups
from levymill.reports.returns import RETURN_KEY

ALL_PERIODS = "ALL"
# 2**13 registers give distinct counts a standard error of about 1.2%.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_counts(placed_lines: DataFrame) -> DataFrame:
    """Estimate distinct devices, SKUs and device-SKU pairs per jurisdiction and quarter.

    The ``ALL`` rows merge the quarterly HyperLogLog sketches, so the input is scanned only once.
    """
    has_sku = F.col("sku").isNotNull()
    sketch_keys = {
        "device_count": F.xxhash64("device_number"),
        "sku_count": F.when(has_sku, F.xxhash64("sku")),
        "pair_count": F.when(has_sku, F.xxhash64("device_number", "sku")),
    }
    sketches = (
        placed_lines.dropna(subset=["jurisdiction_code", "txn_date"])
        .groupBy("jurisdiction_code", filing_period("txn_date").alias("quarter"))
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.hll_sketch_agg(key, HLL_PRECISION).alias(name)
                for name, key in sketch_keys.items()
            ],
        )
    )
    return (
        sketches.withColumn(
            "filing_period", F.explode(F.array("quarter", F.lit(ALL_PERIODS)))
        )
        .groupBy("jurisdiction_code", "filing_period")
        .agg(
            tally("line_count").alias("line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ],
        )
    )


def estimate_amount_quantiles(classified_lines: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of valid amounts per class and quarter."""
    quantiles = F.percentile_approx(
        "net_sales", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        classified_lines.filter("amount_ok")
        .groupBy("product_class", filing_period("txn_date").alias("filing_period"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("net_sales").alias("min_amount"),
            F.max("net_sales").alias("max_amount"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_descriptions(
    descriptions: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find descriptions in at least ``min_support`` of the rows, in one pass without a group-by.

    The frequent-items sketch is sized for an error below ``min_support / 4``. Filtering at
    ``0.75 * min_support`` therefore keeps every item above the support and none below half of it.
    """
    top_k = round(2 / min_support)
    max_items_tracked = round(24 / min_support)
    frequent_items = F.call_function(
        "approx_top_k", F.col("description"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        descriptions.agg(
            frequent_items.alias("frequent"), F.count("*").alias("total_lines")
        )
        .select(
            F.inline("frequent").alias("description", "estimated_lines"), "total_lines"
        )
        .filter(F.col("estimated_lines") >= F.col("total_lines") * min_support * 0.75)
    )


def draw_audit_sample(
    placed_lines: DataFrame,
    lookups: Lookups,
    per_stratum: int = 25,
    seed: str = "audit",
) -> DataFrame:
    """Draw a weighted sample of up to ``per_stratum`` taxed lines per period and jurisdiction.

    Lines are ranked by a hash of the seed and line ID, so an auditor can reproduce the sample
    without Spark. Each task shuffles only its top-ranked lines per stratum, and only the
    sampled lines are classified and taxed.
    """
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("line_id").cast("string")), 256)
    period = filing_period("txn_date", lookups.settings.filing_frequency)
    lines = placed_lines.withColumn("stratum", F.struct(period, "jurisdiction_code"))
    stratum_window = Window.partitionBy("stratum").orderBy(sort_key, "line_id")
    sampled_lines = (
        lines.withColumn("draw_no", F.row_number().over(stratum_window))
        .filter(F.col("draw_no") <= per_stratum)
        .join(
            lines.groupBy("stratum").agg(F.count("*").alias("stratum_lines")), "stratum"
        )
    )
    return filing_fact(
        with_tax_class(sampled_lines, lookups.sku_classes), lookups
    ).select(
        "line_id",
        *RETURN_KEY,
        "draw_no",
        "net_sales",
        "applied_rate",
        "line_tax",
        "stratum_lines",
        safe_divide(
            "stratum_lines", F.least("stratum_lines", F.lit(per_stratum))
        ).alias("weight"),
    )
