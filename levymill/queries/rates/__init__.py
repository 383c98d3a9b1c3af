"""Queries for the rate timeline, rate data quality and the tax impact of rate changes."""

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.plans.books import Books
from levymill.reports import lookup_quality, what_if


def rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disjoint date segments per jurisdiction with their state, local and total rates."""
    return Books.open(spark, data_dir).lookups.rate_timeline


def rate_window_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, missing bounds and invalid values in the rate table."""
    return lookup_quality.find_rate_issues(
        Books.open(spark, data_dir).tables[layouts.RATES]
    )


def frozen_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tax at effective-dated rates with tax at the rates as of the end of Q3."""
    books = Books.open(spark, data_dir)
    return what_if.frozen_rate_effect(books.filing_fact, books.tables[layouts.RATES])


def rate_gap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales in each gap in the rate table and estimate the underreported tax."""
    books = Books.open(spark, data_dir)
    return what_if.rate_gap_exposure(books.mapped_lines, books.tables[layouts.RATES])
