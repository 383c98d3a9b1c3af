"""Queries for sketch-based approximate aggregations and model-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from levymill.models.device_rates import fit_device_rates
from levymill.models.forecast import forecast_tax
from levymill.plans.books import Books
from levymill.reports import estimates, exceptions


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active devices and products per jurisdiction, by quarter and overall."""
    return estimates.estimate_active_counts(Books.open(spark, data_dir).placed_lines)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per product class and quarter."""
    return estimates.estimate_amount_quantiles(
        Books.open(spark, data_dir).classed_lines
    )


def approx_frequent_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent descriptions (heavy hitters) among unclassified sales."""
    lines = Books.open(spark, data_dir).classed_lines
    return estimates.find_frequent_descriptions(
        exceptions.get_unclassified_descriptions(lines)
    )


def device_rate_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the tax rate that each device charges and compare it with the expected rate."""
    return fit_device_rates(Books.open(spark, data_dir).audit_fact)


def tax_liability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly tax per jurisdiction for the next quarter, alongside the actuals."""
    return forecast_tax(Books.open(spark, data_dir).filing_fact)
