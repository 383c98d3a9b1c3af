"""Sales mapping coverage, and a prioritized worklist for reaching the sign-off threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName, as_column
from levymill.functions.aggregates import tally, total
from levymill.functions.money import safe_divide
from levymill.functions.text import is_blank
from levymill.operators.placements import BY_ZIP
from levymill.operators.policy import BY_CLASS, BY_DEFAULT
from levymill.operators.running import with_cumulative_sums
from levymill.operators.sku_classes import with_tax_class
from levymill.operators.subtotals import compute_subtotals
from levymill.storage import materialize

COVERAGE_THRESHOLD_PERCENT = 99


def is_covered() -> Column:
    """Return whether a filing fact line has a class, a jurisdiction and a rate."""
    return F.col("product_class").isNotNull() & F.col("has_rate")


def meets_coverage_threshold(
    covered_lines: ColumnOrName, line_count: ColumnOrName
) -> Column:
    """Check coverage against the threshold, using integer arithmetic so that exactly 99% passes."""
    return (
        as_column(covered_lines) * 100
        >= as_column(line_count) * COVERAGE_THRESHOLD_PERCENT
    )


def coverage_summary(filing_fact: DataFrame) -> DataFrame:
    """Compute line and sales coverage per period, per jurisdiction and overall."""
    counts = {
        "line_count": F.count("*"),
        "class_lines": F.count("product_class"),
        "jurisdiction_lines": F.count("jurisdiction_code"),
        "rate_lines": F.count_if("has_rate"),
        "covered_lines": F.count_if(is_covered()),
    }
    pre_aggregated = filing_fact.groupBy("filing_period", "jurisdiction_code").agg(
        *[count.alias(name) for name, count in counts.items()],
        total(F.abs("net_sales")).alias("sales"),
        total(F.abs("net_sales"), where=is_covered()).alias("covered_sales"),
    )
    covered_lines = tally("covered_lines")
    line_count = tally("line_count")
    measures = {name: tally(name) for name in counts} | {
        "line_coverage": safe_divide(covered_lines, line_count),
        "sales_coverage": safe_divide(total("covered_sales"), total("sales")),
        "passed": (line_count > 0)
        & meets_coverage_threshold(covered_lines, line_count),
    }
    subtotals = compute_subtotals(
        pre_aggregated,
        "scope_kind",
        {"period": ["filing_period"], "jurisdiction": ["jurisdiction_code"], "all": []},
        [measure.alias(name) for name, measure in measures.items()],
    )
    scope_key = F.coalesce("filing_period", "jurisdiction_code").alias("scope_key")
    return subtotals.select("scope_kind", scope_key, *measures)


def coverage_worklist(paid_lines: DataFrame, sku_classes: DataFrame) -> DataFrame:
    """Rank unmapped SKUs by line count and flag those needed to reach the coverage threshold."""
    sku_sales = paid_lines.groupBy("sku").agg(
        F.count("*").alias("line_count"), total("net_sales").alias("net_sales")
    )
    has_class = F.col("product_class").isNotNull()
    skus = materialize(
        with_tax_class(sku_sales, sku_classes).select(
            *sku_sales.columns, "product_class"
        )
    )
    totals = skus.agg(
        F.struct(
            tally("line_count").alias("lines"),
            tally("line_count", has_class).alias("classed"),
        )
    )
    ranked = with_cumulative_sums(
        skus.filter(~has_class & ~is_blank("sku")).select(*sku_sales.columns),
        order_by=[F.desc("line_count"), F.desc("net_sales"), F.col("sku")],
        sums={"work_order": F.lit(1), "cumulative_lines": F.col("line_count")},
    )
    covered_after = F.col("totals.classed") + F.col("cumulative_lines")
    return ranked.withColumn("totals", totals.scalar()).select(
        "sku",
        "work_order",
        "line_count",
        "net_sales",
        "cumulative_lines",
        safe_divide(covered_after, "totals.lines").alias("coverage_after"),
        (
            ~meets_coverage_threshold(
                covered_after - F.col("line_count"), "totals.lines"
            )
        ).alias("is_needed"),
    )


def zip_fallback_impact(filing_fact: DataFrame) -> DataFrame:
    """Summarize sales whose jurisdiction came from the ZIP fallback, per affected tax return."""
    resolved_by_zip = F.col("resolved_by") == BY_ZIP
    return (
        filing_fact.groupBy("filing_period", "jurisdiction_code")
        .agg(
            F.count_distinct(F.when(resolved_by_zip, F.col("device_number"))).alias(
                "zip_devices"
            ),
            F.count_if(resolved_by_zip).alias("zip_lines"),
            total("net_sales", where=resolved_by_zip).alias("zip_sales"),
            total("line_tax", where=resolved_by_zip).alias("zip_tax"),
            F.count("*").alias("line_count"),
            total("line_tax").alias("tax_due"),
        )
        .filter(F.col("zip_lines") > 0)
        .withColumn("zip_share", safe_divide("zip_lines", "line_count"))
    )


def vendor_coverage(audit_fact: DataFrame) -> DataFrame:
    """Summarize policy and rate coverage and tax for vendor rows, per period and jurisdiction."""
    decision_path = F.col("taxability_decision_path")
    sum_cols = ("taxable_gross", "nontax_gross", "true_sales")
    covered_rows = F.count_if((decision_path != BY_DEFAULT) & F.col("has_rate"))
    return audit_fact.groupBy("filing_period", "jurisdiction_code").agg(
        F.count("*").alias("row_count"),
        F.count_if(decision_path == BY_CLASS).alias("policy_rows"),
        covered_rows.alias("covered_rows"),
        *[total(name).alias(name) for name in (*sum_cols, "sales_tax_computed")],
        meets_coverage_threshold(covered_rows, F.count("*")).alias("passed"),
    )
