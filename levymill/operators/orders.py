"""Normalization of the two sales feeds: order lines and the telemetry vendor's export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.money import MONEY, coalesce_zero
from levymill.functions.parsing import parse_date, parse_decimal
from levymill.functions.periods import to_local_time
from levymill.functions.text import trim
from levymill.layouts import ORDERS
from levymill.operators.columns import conform_to_layout

# Payment statuses for which an order line counts as a sale.
PAID_STATUSES = ("PAID", "APPROVED", "SUCCESSFUL CHARGE")


def normalize_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw order lines, under any accepted header alias, and flag the paid ones.

    No rows are dropped: an invalid date becomes null, and an invalid amount becomes zero with
    ``amount_ok`` set to false. The original strings are preserved in ``raw_txn_date`` and
    ``raw_net_sales``. Columns outside the layout are dropped unless listed in ``keep``.
    """
    amount = parse_decimal("net_sales")
    is_paid = F.upper(trim("txn_status")).isin(*PAID_STATUSES)
    return conform_to_layout(orders, ORDERS, keep).withColumns(
        {
            "raw_txn_date": F.col("txn_date"),
            "raw_net_sales": F.col("net_sales"),
            "txn_date": parse_date("txn_date"),
            "net_sales": coalesce_zero(amount),
            "amount_ok": amount.isNotNull(),
            "is_paid": F.coalesce(is_paid, F.lit(False)),
        }
    )


def filter_paid(lines: DataFrame) -> DataFrame:
    """Filter normalized order lines to the paid ones."""
    return lines.filter("is_paid")


def normalize_exports(exports: DataFrame, time_zone: str) -> DataFrame:
    """Add ``sold_local`` and ``sale_date`` in local time, and the ``gross`` price after discount.

    Machines record UTC, so an evening sale's local date is the day before the recorded one. The
    machine's ``order_date`` is used only as a fallback when there is no timestamp to convert.
    """
    sold_local = to_local_time("sold_at", time_zone)
    return exports.withColumns(
        {
            "sold_local": sold_local,
            "sale_date": F.coalesce(sold_local.cast("date"), F.col("order_date")),
            "gross": (coalesce_zero("extended_price") - coalesce_zero("discount")).cast(
                MONEY
            ),
        }
    )


def filter_by_sale_date(
    exports: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter normalized export rows to an inclusive range of local sale dates."""
    # UTC offsets are under a day. This wider filter on the stored columns allows predicate pushdown.
    lower_bound = F.date_sub(F.lit(start_date), 1).cast("timestamp_ntz")
    upper_bound = F.date_add(F.lit(end_date), 2).cast("timestamp_ntz")
    pushdown_filter = F.col("sold_at").between(lower_bound, upper_bound) | F.col(
        "order_date"
    ).between(start_date, end_date)
    return exports.filter(
        pushdown_filter & F.col("sale_date").between(start_date, end_date)
    )
