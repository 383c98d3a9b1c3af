"""What-if reports on the tax impact of rate and policy changes, local exemptions and rate gaps."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import tally, total
from levymill.functions.money import (
    RATE,
    TOTAL,
    coalesce_zero,
    calculate_tax,
    net_of_tax,
)
from levymill.functions.periods import filing_period
from levymill.functions.taxability import STATE, applied_rate, is_due
from levymill.functions.text import normalize_key
from levymill.operators.joins import lookup_join
from levymill.operators.placements import with_jurisdiction
from levymill.operators.policy import build_policy_intervals, with_class_category
from levymill.operators.rates import get_rates_as_of, with_rates
from levymill.plans.lookups import Lookups
from levymill.reports.lookup_quality import find_rate_issues
from levymill.reports.returns import RETURN_KEY

BASELINE_DAY = date(2025, 9, 30)


def frozen_rate_effect(
    filing_fact: DataFrame, rates: DataFrame, baseline_day: date = BASELINE_DAY
) -> DataFrame:
    """Isolate the impact of rate changes by comparing tax due with tax at the baseline rates."""
    baseline = get_rates_as_of(rates, baseline_day).withColumnRenamed(
        "local_rate", "baseline_local_rate"
    )
    baseline_rate = applied_rate("taxability", "combined_rate", "baseline_local_rate")
    return (
        lookup_join(
            filing_fact.dropna(subset=RETURN_KEY), baseline, "jurisdiction_code"
        )
        .groupBy(*RETURN_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("applied_rate") != baseline_rate).alias("changed_lines"),
            total("line_tax").alias("tax_due"),
            total(calculate_tax("net_sales", baseline_rate)).alias("baseline_tax"),
        )
        .withColumn(
            "rate_effect", (F.col("tax_due") - F.col("baseline_tax")).cast(TOTAL)
        )
    )


def policy_change_effect(paid_lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Compare tax under the sale-date policy and the current policy, by class and filing period."""
    sku_classes = with_class_category(lookups.catalog).select("sku", "class_category")
    in_policy_interval = F.unix_date("txn_date").between(
        F.col("span_from"), F.col("span_to")
    )
    lines_with_policy = lookup_join(
        lookup_join(paid_lines, sku_classes, "sku", how="inner"),
        build_policy_intervals(lookups.policy_revisions),
        "class_category",
        where=in_policy_interval,
        how="inner",
    )
    lines_with_rates = with_rates(
        with_jurisdiction(lines_with_policy, lookups.stays), lookups.rate_timeline
    )

    def sum_tax(taxability_col: str) -> Column:
        return total(
            calculate_tax(
                "net_sales", applied_rate(taxability_col, "total_rate", "local_rate")
            )
        )

    taxability_changed = F.col("taxability_then") != F.col("taxability_now")
    period = filing_period("txn_date", lookups.settings.filing_frequency)
    return lines_with_rates.groupBy(
        "class_category", period.alias("filing_period")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(taxability_changed).alias("changed_lines"),
        total("net_sales", where=taxability_changed).alias("changed_sales"),
        sum_tax("taxability_then").alias("tax_then"),
        sum_tax("taxability_now").alias("tax_now"),
    )


def waived_tax(audit_fact: DataFrame) -> DataFrame:
    """Calculate the tax waived by local exemptions, by jurisdiction and class."""
    rate_without_exemption = applied_rate(
        "assumed_taxability_final", "total_rate", "local_rate"
    )
    return (
        audit_fact.filter(F.col("eff_total_rate") != rate_without_exemption)
        .groupBy("jurisdiction_code", "class_category")
        .agg(
            F.count("*").alias("row_count"),
            total("gross").alias("gross_sales"),
            total("sales_tax_computed").alias("tax_with"),
            total(F.col("gross") - net_of_tax("gross", rate_without_exemption)).alias(
                "tax_without"
            ),
        )
        .withColumn(
            "tax_waived", (F.col("tax_without") - F.col("tax_with")).cast(TOTAL)
        )
    )


def rate_gap_exposure(mapped_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each rate table gap with the affected sales and their tax at the next rate."""
    gaps = (
        find_rate_issues(rates)
        .filter(F.col("issue") == "GAP")
        .select(
            "jurisdiction_code",
            normalize_key("component").alias("component"),
            F.col("issue_from").alias("gap_from"),
            F.col("issue_to").alias("gap_to"),
            coalesce_zero("rate", RATE).alias("next_rate"),
        )
    )
    daily_sales = mapped_lines.groupBy(
        F.col("jurisdiction_code").alias("sold_in"), "txn_date", "taxability"
    ).agg(F.count("*").alias("line_count"), total("net_sales").alias("net_sales"))
    join_conditions = [
        F.col("sold_in") == F.col("jurisdiction_code"),
        F.col("txn_date").between(F.col("gap_from"), F.col("gap_to")),
        is_due("taxability", to_state=F.col("component") == STATE),
    ]
    return (
        gaps.join(daily_sales, join_conditions, "left")
        .groupBy(*gaps.columns)
        .agg(
            tally("line_count").alias("line_count"),
            total("net_sales").alias("exposed_sales"),
        )
        .withColumn("missed_tax", calculate_tax("exposed_sales", "next_rate", TOTAL))
    )
