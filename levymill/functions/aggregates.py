"""Aggregates shared by the reports. All use map-side partial aggregation, so hot keys are cheap."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName, as_column
from levymill.functions.money import TOTAL, coalesce_zero


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. An empty sum is zero."""
    amount = as_column(amount)
    return coalesce_zero(
        F.sum(amount if where is None else F.when(where, amount)), TOTAL
    )


def tally(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by ``where``. An empty sum is zero."""
    count = as_column(count)
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))


def single_distinct_value(value: ColumnOrName) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def last_non_null(value: ColumnOrName, order_by: Column) -> Column:
    """Return the last non-null value when ordered by ``order_by``."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), order_by))


def fingerprint(*columns: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Compute an order-independent 128-bit hash of a group or window. Rows must be distinct."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (0, 1)]
    if over is not None:
        hashes = [hash_col.over(over) for hash_col in hashes]
    return F.concat_ws("-", *map(F.hex, hashes))
