"""Sales and tax summaries by jurisdiction, device and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import tally, total
from levymill.functions.money import safe_divide
from levymill.functions.periods import filing_period
from levymill.functions.taxability import EXEMPT, LOCAL_ONLY, TAXABLE
from levymill.operators.joins import lookup_join
from levymill.operators.subtotals import compute_subtotals


def jurisdiction_summary(
    fact: DataFrame, tax_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate line count, sales and ``tax_col`` by jurisdiction and any ``per`` columns.

    Lines without a jurisdiction are grouped under a null key, so totals match the fact table.
    """
    return fact.groupBy(*per, "jurisdiction_code").agg(
        F.count("*").alias("line_count"),
        total("net_sales").alias("net_sales"),
        total(tax_col).alias("tax_collected"),
    )


def mapped_summary(fact: DataFrame, tax_col: str = "line_tax") -> DataFrame:
    """Return the jurisdiction summary, excluding lines with no jurisdiction."""
    return jurisdiction_summary(
        fact.filter(F.col("jurisdiction_code").isNotNull()), tax_col
    )


def tax_owed(filing_fact: DataFrame, jurisdiction_names: DataFrame) -> DataFrame:
    """Return tax due per jurisdiction across all dates, with a count of lines missing a rate."""
    totals = filing_fact.groupBy("jurisdiction_code").agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("has_rate")).alias("unrated_lines"),
        total("net_sales").alias("net_sales"),
        total("line_tax").alias("tax_due"),
    )
    with_names = lookup_join(totals, jurisdiction_names, "jurisdiction_code")
    return with_names.select(*jurisdiction_names.columns, *totals.columns[1:])


def device_rollup(filing_fact: DataFrame) -> DataFrame:
    """Roll up tax due and sales by taxability to device, jurisdiction and grand total levels."""
    taxability = F.col("taxability")
    amounts = {
        "taxable_sales": total("net_sales", where=taxability == TAXABLE),
        "local_only_sales": total("net_sales", where=taxability == LOCAL_ONLY),
        "exempt_sales": total("net_sales", where=taxability == EXEMPT),
        "tax_due": total("line_tax"),
    }
    device_totals = filing_fact.groupBy("jurisdiction_code", "device_number").agg(
        F.count("*").alias("line_count"),
        *[amount.alias(name) for name, amount in amounts.items()],
    )
    levels = {
        "device": ["jurisdiction_code", "device_number"],
        "jurisdiction": ["jurisdiction_code"],
        "total": [],
    }
    aggs = [
        tally("line_count").alias("line_count"),
        *[total(name).alias(name) for name in amounts],
    ]
    return compute_subtotals(device_totals, "rollup_level", levels, aggs)


def top_devices(filing_fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` devices by sales per period and jurisdiction, with their sales share."""
    keys = ["filing_period", "jurisdiction_code"]
    device_totals = (
        filing_fact.dropna(subset=keys)
        .groupBy(*keys, "device_number")
        .agg(
            F.count("*").alias("line_count"),
            total("net_sales").alias("net_sales"),
            total("line_tax").alias("tax_due"),
        )
    )
    # Add each group's total as an extra row that ranks first. Each task then shuffles only its
    # local top N, so no partition holds all of a jurisdiction's devices and the fact table is
    # scanned once.
    aggs = [
        tally("line_count").alias("line_count"),
        *[total(name).alias(name) for name in ("net_sales", "tax_due")],
    ]
    with_totals = device_totals.groupingSets(
        [[*keys, "device_number"], keys], *keys, "device_number"
    ).agg(F.grouping("device_number").alias("is_total"), *aggs)
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("is_total"), F.desc("net_sales"), "device_number"
    )
    return (
        with_totals.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n + 1)
        .withColumn(
            "sales_share",
            safe_divide("net_sales", F.first("net_sales").over(rank_window)),
        )
        .filter(F.col("position") > 1)
        .select(
            *keys,
            (F.col("position") - 1).alias("sales_rank"),
            "device_number",
            "line_count",
            "net_sales",
            "tax_due",
            "sales_share",
        )
    )


def quarter_variance(filing_fact: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes in quarterly tax per jurisdiction."""
    quarter_no = F.year("txn_date") * 4 + F.quarter("txn_date")
    quarterly_totals = (
        filing_fact.dropna(subset=["jurisdiction_code", "txn_date"])
        .groupBy("jurisdiction_code", quarter_no.alias("quarter_no"))
        .agg(
            filing_period(F.min("txn_date")).alias("filing_period"),
            total("net_sales").alias("net_sales"),
            total("line_tax").alias("tax_due"),
        )
    )
    jurisdiction_window = Window.partitionBy("jurisdiction_code").orderBy("quarter_no")
    prior_quarter = F.max("tax_due").over(jurisdiction_window.rangeBetween(-1, -1))
    prior_year = F.max("tax_due").over(jurisdiction_window.rangeBetween(-4, -4))
    return quarterly_totals.withColumns(
        {
            "effective_rate": safe_divide("tax_due", "net_sales"),
            "prior_quarter_tax": prior_quarter,
            "prior_year_tax": prior_year,
            "quarter_change": safe_divide(
                F.col("tax_due") - prior_quarter, F.abs(prior_quarter)
            ),
            "year_change": safe_divide(
                F.col("tax_due") - prior_year, F.abs(prior_year)
            ),
        }
    ).drop("quarter_no")
