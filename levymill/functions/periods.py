"""Column expressions for filing periods, local sale dates and date ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName, as_column
from levymill.settings import FilingFrequency

# Sentinel epoch days for open-ended date ranges. Both are outside the range of real dates.
OPEN_START = -(2**30)
OPEN_END = 2**30
# Partition value for sales with no date and therefore no filing period.
UNDATED_PERIOD = "undated"


def filing_period(
    date_col: ColumnOrName, frequency: FilingFrequency = FilingFrequency.QUARTERLY
) -> Column:
    """Return the filing period label for a date, such as ``2025_M11``, ``2025_Q4`` or ``2025``."""
    year = F.year(date_col).cast("string")
    match FilingFrequency(frequency):
        case FilingFrequency.MONTHLY:
            return F.concat(
                year, F.lit("_M"), F.lpad(F.month(date_col).cast("string"), 2, "0")
            )
        case FilingFrequency.QUARTERLY:
            return F.concat(year, F.lit("_Q"), F.quarter(date_col).cast("string"))
        case FilingFrequency.ANNUAL:
            return year


def quarter_end(date_col: ColumnOrName) -> Column:
    """Return the last day of the date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


def to_local_time(utc_time: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to ``time_zone``, regardless of the session time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def to_epoch_day(date_col: ColumnOrName, if_null: int) -> Column:
    """Convert a date to epoch days, using a sentinel for null so open ranges compare numerically."""
    return F.coalesce(F.unix_date(as_column(date_col)), F.lit(if_null))
