"""Incrementally updated tables of running totals.

Rows can arrive arbitrarily late, so streaming state could never be evicted and would grow without
bound. The stored table serves as the state instead: each batch is aggregated and appended, and the
increments are merged on read. Each new version records the batch tag so replays can be detected.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.labels import explode_matching_labels
from levymill.functions.taxability import EXEMPT
from levymill.operators.orders import normalize_exports, normalize_orders
from levymill.plans import facts
from levymill.plans.lookups import Lookups
from levymill.reports.coverage import COVERAGE_THRESHOLD_PERCENT, is_covered
from levymill.reports.returns import RETURN_KEY
from levymill.sinks.running_totals import RunningTotals
from levymill.sinks.versioned import VersionedTable
from levymill.storage import materialize
from levymill.streaming.feeds import batch_tag, for_each_batch

_FILE_ALERTS_SQL = f"""
    SELECT source_file, if(paid_lines = 0, 'empty_fact', 'low_coverage') AS alert,
           * EXCEPT (source_file)
    FROM totals
    WHERE paid_lines = 0 OR covered_lines * 100 < paid_lines * {COVERAGE_THRESHOLD_PERCENT}
"""


def _update_running_totals(
    stream: DataFrame,
    aggregations: Mapping[str, str],
    out: str,
    name: str,
    *shown_as: str,
) -> DataFrame:
    totals = RunningTotals(f"{out}/{name}", stream, aggregations, *shown_as)
    for_each_batch(
        stream,
        out,
        lambda batch_df, batch_id: totals.add(batch_df, batch_tag(batch_id)),
    )
    return totals.read()


def update_period_summary(orders: DataFrame, lookups: Lookups, out: str) -> DataFrame:
    """Update ``<out>/period_summary``. A late-arriving sale updates the period it occurred in."""
    lookups = lookups.frozen(*facts.FILING_LOOKUPS)
    lines = facts.filing_fact(
        facts.build_mapped_sales(orders, lookups), lookups
    ).select(
        *RETURN_KEY,
        F.lit(1).alias("line_count"),
        "net_sales",
        F.when(F.col("taxability") == EXEMPT, F.col("net_sales")).alias("exempt_sales"),
        F.col("line_tax").alias("tax_due"),
        F.col("received_at").alias("last_received_at"),
    )
    sums = dict.fromkeys(["net_sales", "exempt_sales", "tax_due"], "total")
    aggregations = {"line_count": "tally", **sums, "last_received_at": "max"}
    return _update_running_totals(lines, aggregations, out, "period_summary")


def update_device_days(exports: DataFrame, lookups: Lookups, out: str) -> DataFrame:
    """Update ``<out>/device_days`` with sales and tax per device and local date."""
    lookups = lookups.frozen(*facts.AUDIT_LOOKUPS)
    sales = facts.audit_fact(
        normalize_exports(exports, lookups.settings.time_zone), lookups
    ).select(
        "device_id",
        "sale_date",
        F.lit(1).alias("row_count"),
        F.col("gross").alias("gross_sales"),
        "true_sales",
        F.col("sales_tax_computed").alias("tax_computed"),
        "tax_collected",
    )
    sums = dict.fromkeys(
        ["gross_sales", "true_sales", "tax_computed", "tax_collected"], "total"
    )
    return _update_running_totals(
        sales, {"row_count": "tally", **sums}, out, "device_days"
    )


def update_exception_queue(orders: DataFrame, lookups: Lookups, out: str) -> DataFrame:
    """Update ``<out>/exception_queue`` with unmapped SKUs and devices.

    Each item is appended to ``<out>/announcements`` once, in the batch where it first appears.
    """
    unmapped_conditions = {
        "sku": F.col("product_class").isNull(),
        "device": F.col("jurisdiction_code").isNull(),
    }
    item_key = F.when(F.col("item_kind") == "sku", F.col("sku")).otherwise(
        F.col("device_number")
    )
    lines = facts.build_mapped_sales(orders, lookups.frozen("sku_classes", "stays"))
    unmapped_items = lines.withColumn(
        "item_kind", explode_matching_labels(unmapped_conditions)
    ).select(
        "item_kind",
        item_key.alias("item_key"),
        F.lit(1).alias("line_count"),
        "net_sales",
        F.col("received_at").alias("first_seen_at"),
        F.col("received_at").alias("last_seen_at"),
    )
    queue = RunningTotals(
        f"{out}/exception_queue",
        unmapped_items,
        {
            "line_count": "tally",
            "net_sales": "total",
            "first_seen_at": "min",
            "last_seen_at": "max",
        },
    )
    announcements = VersionedTable(orders.sparkSession, f"{out}/announcements")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not queue.is_at(tag := batch_tag(batch_id)):
            batch_totals = materialize(queue.added(batch_df))
            new_items = queue.unknown(batch_totals)
            announcements.append(
                new_items.select("item_kind", "item_key", "first_seen_at"), tag
            )
            queue.add(batch_totals, tag)

    for_each_batch(unmapped_items, out, process_batch)
    return queue.read()


def update_coverage_alerts(orders: DataFrame, lookups: Lookups, out: str) -> DataFrame:
    """Update ``<out>/coverage_alerts``: files below the coverage threshold or with no paid lines.

    Each file is evaluated on all its lines received so far, so later lines can clear an alert.
    """
    lookups = lookups.frozen(*facts.FILING_LOOKUPS)
    is_paid = F.col("is_paid")
    mapped_df = facts.mapped_lines(normalize_orders(orders), lookups)
    lines = facts.filing_fact(mapped_df, lookups).select(
        "source_file",
        "received_at",
        F.lit(1).alias("line_count"),
        is_paid.cast("int").alias("paid_lines"),
        (is_paid & is_covered()).cast("int").alias("covered_lines"),
    )
    counts = dict.fromkeys(["line_count", "paid_lines", "covered_lines"], "tally")
    aggregations = {"received_at": "min", **counts}
    return _update_running_totals(
        lines, aggregations, out, "coverage_alerts", _FILE_ALERTS_SQL
    )
