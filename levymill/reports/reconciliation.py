"""Reconciliation of sales and tax across data sources and calculation methods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import total
from levymill.functions.labels import first_matching_label
from levymill.functions.money import FILING_TOLERANCE, MONEY, TOTAL, coalesce_zero
from levymill.operators.joins import lookup_join, union_by_name
from levymill.plans import facts
from levymill.plans.lookups import Lookups
from levymill.reports.returns import RETURN_KEY
from levymill.storage import materialize


def get_latest_filings(filed_returns: DataFrame) -> DataFrame:
    """Return the latest filed amount per site and period, as later filings amend earlier ones."""
    latest_amount = F.max_by("tax_filed", F.struct("filed_on", "filing_id"))
    return filed_returns.groupBy("license_no", "device_number", *RETURN_KEY).agg(
        coalesce_zero(latest_amount).alias("tax_filed")
    )


def filing_parity(
    audit_fact: DataFrame, filed_returns: DataFrame, keys: Sequence[str] = RETURN_KEY
) -> DataFrame:
    """Compare computed and filed tax per period and jurisdiction. A missing amount is null.

    Add ``device_number`` to ``keys`` to break differences down by site.
    """
    combined = union_by_name(
        audit_fact.select(
            *RETURN_KEY, F.col("device_id").alias("device_number"), "sales_tax_computed"
        ),
        get_latest_filings(filed_returns),
    )
    computed = F.col("tax_computed")
    filed = F.col("tax_filed")
    outcome = first_matching_label(
        {
            "not_filed": filed.isNull(),
            "not_computed": computed.isNull(),
            "ok": F.abs(computed - filed) <= FILING_TOLERANCE,
        },
        otherwise="mismatch",
    )
    return (
        combined.groupBy(*keys)
        .agg(
            F.sum("sales_tax_computed").cast(TOTAL).alias("tax_computed"),
            F.sum("tax_filed").cast(TOTAL).alias("tax_filed"),
        )
        .withColumns({"difference": (computed - filed).cast(TOTAL), "outcome": outcome})
    )


def collected_vs_computed(audit_fact: DataFrame) -> DataFrame:
    """Compare collected and computed tax per device and month."""
    shortfall = F.col("sales_tax_computed") - coalesce_zero("tax_collected")
    return audit_fact.groupBy(
        "device_id", F.trunc("order_date", "month").alias("sale_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(shortfall != 0).alias("differing_rows"),
        total("tax_collected").alias("tax_collected"),
        total("sales_tax_computed").alias("tax_computed"),
        total(shortfall, where=shortfall > 0).alias("under_collected"),
        total(-shortfall, where=shortfall < 0).alias("over_collected"),
    )


def flat_vs_component(paid_lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Return lines where the flat and component tax calculations differ, with the cause.

    Both calculations run in a single pass over the lines to avoid joining the two fact tables.
    """
    with_flat_tax = facts.flat_fact(paid_lines, lookups).select(
        *paid_lines.columns,
        F.col("jurisdiction_code").alias("flat_jurisdiction"),
        F.col("taxability").alias("flat_taxability"),
        F.col("applied_rate").alias("flat_rate"),
        F.col("line_tax").alias("flat_tax"),
    )
    filing_fact = facts.filing_fact(facts.mapped_lines(with_flat_tax, lookups), lookups)
    combined = facts.component_fact(filing_fact, lookups)
    cause = first_matching_label(
        {
            "jurisdiction": ~F.col("flat_jurisdiction").eqNullSafe(
                F.col("jurisdiction_code")
            ),
            "taxability": F.col("flat_taxability") != F.col("taxability"),
            "rate": F.col("flat_rate") != F.col("applied_rate"),
        },
        otherwise="rounding",
    )
    return combined.filter(F.col("flat_tax") != F.col("tax_total")).select(
        "line_id",
        "flat_tax",
        F.col("tax_total").alias("component_tax"),
        (F.col("tax_total") - F.col("flat_tax")).cast(MONEY).alias("difference"),
        cause.alias("cause"),
    )


def reconcile_feeds(paid_lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Reconcile the order feed with the vendor export by day, for each device in the export."""
    keys = ["device_number", "sale_date"]
    export_sales = exports.withColumnRenamed("device_id", "device_number").select(
        *keys, "gross"
    )
    devices = materialize(export_sales.select("device_number").distinct())
    order_sales = lookup_join(
        paid_lines, devices, "device_number", how="left_semi"
    ).select("device_number", F.col("txn_date").alias("sale_date"), "net_sales")
    order_line_count = F.col("order_lines")
    export_row_count = F.col("export_rows")
    difference = (F.col("order_amount") - F.col("export_amount")).cast(TOTAL)
    outcome = first_matching_label(
        {
            "orders_only": export_row_count == 0,
            "export_only": order_line_count == 0,
            "match": (order_line_count == export_row_count) & (difference == 0),
        },
        otherwise="differs",
    )
    return (
        union_by_name(order_sales, export_sales)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("net_sales").alias("order_lines"),
            F.count("gross").alias("export_rows"),
            total("net_sales").alias("order_amount"),
            total("gross").alias("export_amount"),
        )
        .withColumns({"difference": difference, "outcome": outcome})
    )
