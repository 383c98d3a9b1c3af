"""State tax return figures, supporting schedules and amendments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import tally, total
from levymill.functions.money import FILING_TOLERANCE, TOTAL, calculate_tax
from levymill.functions.periods import filing_period, quarter_end
from levymill.functions.taxability import EXEMPT, LOCAL_ONLY, STATE, is_due
from levymill.operators.tax import allocate_line_tax

# Composite key that identifies a tax return.
RETURN_KEY = ("filing_period", "jurisdiction_code")
DAYS_TO_FILE = 20
FIGURE_ORDER = ("jurisdiction_code", "component")


def group_by_tax_allocation(filing_fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``line_count`` and sales for lines with the same tax allocation.

    Vending prices have low cardinality, so allocating tax once per group instead of once per line
    stays cheap regardless of the number of lines.
    """
    keys = [
        *RETURN_KEY,
        "valid_from",
        "taxability",
        "applied_rate",
        "line_tax",
        *extra_keys,
    ]
    return filing_fact.groupBy(*keys).agg(
        F.count("*").alias("line_count"), total("net_sales").alias("net_sales")
    )


def _aggregate_figures(
    groups: DataFrame, split_weights: DataFrame, *extra_aggs: Column
) -> DataFrame:
    is_taxable = is_due("taxability", to_state=F.col("component").eqNullSafe(STATE))
    return (
        allocate_line_tax(groups, split_weights)
        .groupBy(*RETURN_KEY, "component")
        .agg(
            tally("line_count").alias("line_count"),
            total("net_sales").alias("gross_sales"),
            total("net_sales", where=~is_taxable).alias("exempt_sales"),
            total("net_sales", where=is_taxable).alias("taxable_sales"),
            total(F.col("component_tax") * F.col("line_count")).alias("tax_due"),
            *extra_aggs,
        )
    )


def compute_return_figures(
    filing_fact: DataFrame, split_weights: DataFrame
) -> DataFrame:
    """Compute gross, exempt and taxable sales and tax due per period, jurisdiction and component.

    Component taxes sum exactly to the fact table's total. Lines without a rate, date or
    jurisdiction are grouped under null keys.
    """
    return _aggregate_figures(group_by_tax_allocation(filing_fact), split_weights)


def compute_figures_with_lineage(
    filing_fact: DataFrame, split_weights: DataFrame
) -> DataFrame:
    """Compute return figures with invalid amount count, source file count and latest arrival."""
    return _aggregate_figures(
        group_by_tax_allocation(filing_fact, "amount_ok", "source_file", "received_at"),
        split_weights,
        tally("line_count", where=~F.col("amount_ok")).alias("bad_amount_lines"),
        F.count_distinct("source_file").alias("file_count"),
        F.max("received_at").alias("last_received_at"),
    )


def exempt_schedule(audit_fact: DataFrame) -> DataFrame:
    """Summarize exempt and local-only sales by class and applied rule to support deductions."""
    taxability = F.col("assumed_taxability_final")
    return (
        audit_fact.filter(taxability.isin(EXEMPT, LOCAL_ONLY))
        .groupBy(*RETURN_KEY, "class_category", "taxability_decision_path", "rule_code")
        .agg(
            F.count("*").alias("row_count"),
            total("true_sales", where=taxability == EXEMPT).alias("exempt_sales"),
            total("true_sales", where=taxability == LOCAL_ONLY).alias(
                "local_only_sales"
            ),
            total("true_sales").alias("state_deduction"),
            total("sales_tax_computed").alias("local_tax"),
        )
    )


def late_sales(filing_fact: DataFrame, days_to_file: int = DAYS_TO_FILE) -> DataFrame:
    """Find quarterly returns that need amending because sales arrived after the filing deadline."""
    is_late = F.coalesce(
        F.col("received_at").cast("date") > F.col("due_date"), F.lit(False)
    )
    return (
        filing_fact.withColumn("filing_period", filing_period("txn_date"))
        .withColumn("due_date", F.date_add(quarter_end("txn_date"), days_to_file))
        .groupBy(*RETURN_KEY, "due_date")
        .agg(
            F.count_if(is_late).alias("late_lines"),
            total("net_sales", where=is_late).alias("late_sales"),
            total("line_tax", where=is_late).alias("late_tax"),
            total("line_tax", where=~is_late).alias("on_time_tax"),
            total("line_tax").alias("amended_tax"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("late_lines") > 0)
    )


def rounding_tieout(filing_fact: DataFrame) -> DataFrame:
    """Compare tax rounded per line with tax computed on total sales at each rate."""
    rate_totals = (
        filing_fact.filter("has_rate")
        .groupBy(*RETURN_KEY, "applied_rate")
        .agg(
            F.count("*").alias("line_count"),
            total("line_tax").alias("tax_by_line"),
            calculate_tax(total("net_sales"), "applied_rate", TOTAL).alias(
                "tax_on_totals"
            ),
        )
    )
    rounding_difference = total(F.col("tax_by_line") - F.col("tax_on_totals"))
    return rate_totals.groupBy(*RETURN_KEY).agg(
        tally("line_count").alias("line_count"),
        total("tax_by_line").alias("tax_by_line"),
        total("tax_on_totals").alias("tax_on_totals"),
        rounding_difference.alias("drift"),
        (F.abs(rounding_difference) <= FILING_TOLERANCE).alias("within_tolerance"),
    )
