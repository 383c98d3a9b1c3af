"""Exact decimal arithmetic for money, with half-even (banker's) rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from levymill.functions import ColumnOrName, as_column

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
RATE = DecimalType(9, 6)
COMPONENT_TAX = DecimalType(20, 4)

CENT = Decimal("0.01")
# Maximum difference, in dollars, at which computed and filed tax still reconcile.
FILING_TOLERANCE = Decimal("0.02")


def as_decimal(value: ColumnOrName, data_type: DecimalType) -> Column:
    """Cast a result back to its declared type, since Spark widens decimals at every operation."""
    return as_column(value).cast(data_type.simpleString())


def zero(data_type: DecimalType = MONEY) -> Column:
    """Return a typed zero literal that does not widen the decimal it is combined with."""
    return as_decimal(F.lit(0), data_type)


def coalesce_zero(value: ColumnOrName, data_type: DecimalType = MONEY) -> Column:
    """Cast the value to ``data_type`` and replace null with zero."""
    return F.coalesce(as_decimal(value, data_type), zero(data_type))


def round_to_cents(amount: ColumnOrName, data_type: DecimalType = MONEY) -> Column:
    """Round half-even to whole cents."""
    return as_decimal(F.bround(amount, 2), data_type)


def calculate_tax(
    amount: ColumnOrName, rate: ColumnOrName, data_type: DecimalType = MONEY
) -> Column:
    """Calculate tax on a tax-exclusive amount, rounding the exact product once to cents."""
    return round_to_cents(as_column(amount) * as_column(rate), data_type)


def calculate_component_tax(
    amount: ColumnOrName, rate: ColumnOrName, data_type: DecimalType = COMPONENT_TAX
) -> Column:
    """Calculate tax for one rate component, rounded half-even to four decimal places."""
    return as_decimal(F.bround(as_column(amount) * as_column(rate), 4), data_type)


def net_of_tax(gross: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the net amount of a tax-inclusive price, or ``gross`` if the rate is not positive."""
    gross, rate = as_column(gross), as_column(rate)
    return F.when(rate > 0, round_to_cents(gross / (rate + 1))).otherwise(
        gross.cast(MONEY)
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is null or zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
