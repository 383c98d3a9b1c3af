"""Estimate the tax rate each device actually charges from its recorded sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.money import safe_divide
from levymill.functions.taxability import TAXABLE


def fit_device_rates(
    audit_fact: DataFrame, min_rows: int = 10, tolerance: float = 0.005
) -> DataFrame:
    """Fit a tax rate per device and jurisdiction and compare it with the expected rate.

    The fitted rate is the least-squares slope of collected tax on pre-tax price, with no intercept.
    A difference above ``tolerance`` suggests a stale rate setting or an unlogged device relocation.
    """
    tax_collected = F.col("tax_collected")
    is_eligible = (
        (F.col("assumed_taxability_final") == TAXABLE)
        & (F.col("eff_total_rate") > 0)
        & (tax_collected > 0)
        & (tax_collected < F.col("taxable_gross"))
    )
    net = (F.col("taxable_gross") - tax_collected).cast("double")
    sum_sq = F.sum(net * net)
    return (
        audit_fact.filter(is_eligible)
        .groupBy("device_id", "jurisdiction_code")
        .agg(
            F.count("*").alias("row_count"),
            safe_divide(F.sum(net * tax_collected), sum_sq).alias("fitted_rate"),
            safe_divide(F.sum(net * net * F.col("eff_total_rate")), sum_sq).alias(
                "expected_rate"
            ),
        )
        .filter(F.col("row_count") >= min_rows)
        .withColumn(
            "is_suspect",
            F.abs(F.col("fitted_rate") - F.col("expected_rate")) > tolerance,
        )
    )
