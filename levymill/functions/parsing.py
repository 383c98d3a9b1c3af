"""Strict parsers for date and number strings. Invalid values return null instead of raising.

Each parser validates the format before casting, because Spark's casts also accept strings such as
``2025`` or ``1e3`` that were not intended as a date or an amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from levymill.functions import ColumnOrName, as_column
from levymill.functions.money import MONEY
from levymill.functions.text import WHITE_SPACE

_PADDING = f"[{WHITE_SPACE}]*+"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_US_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_CLOCK = r"\d\d:\d\d:\d\d"
_INTEGER = r"[+-]?\d+"
_NUMBER_BELOW_A_BILLION = r"[+-]?(?=\.?\d)0*+\d{0,9}(?:\.\d*)?"


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(text, rf"\A{_PADDING}({pattern}){_PADDING}\z", 1)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` or ``M/d/yyyy`` date.

    A trailing time or offset is ignored because order exports already use the local sale date. This
    runs on every sale, so it uses substrings, which are much cheaper than regex capture groups.
    """
    text = as_column(text)
    trimmed = F.ltrim(text, F.lit(WHITE_SPACE))

    def starts_with(pattern: str) -> Column:
        return text.rlike(rf"\A{_PADDING}{pattern}(?:[ T]|{_PADDING}\z)")

    month, day, year = (
        F.substring_index(F.substring_index(trimmed, "/", part), "/", -1)
        for part in (1, 2, 3)
    )
    return (
        F.when(starts_with(_ISO_DATE), F.substring(trimmed, 1, 10))
        .when(
            starts_with(_US_DATE), F.concat_ws("-", F.substring(year, 1, 4), month, day)
        )
        .try_cast("date")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date, accepting only the ``yyyy-MM-dd`` format."""
    return _extract_full_match(text, _ISO_DATE).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp without time zone conversion."""
    return _extract_full_match(text, f"{_ISO_DATE} {_CLOCK}").try_cast("timestamp_ntz")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer that fits in an ``int``."""
    return F.nullif(_extract_full_match(text, _INTEGER), F.lit("")).try_cast("int")


def parse_decimal(text: ColumnOrName, data_type: DecimalType = MONEY) -> Column:
    """Parse a plain decimal below one billion, rounding half-even to the scale of ``data_type``.

    Values with currency symbols, thousands separators or exponents are invalid.
    """
    text, scale = as_column(text), data_type.scale
    # Beyond the rounding digit, it only matters whether any remaining digit is nonzero.
    truncated = F.regexp_replace(
        _extract_full_match(text, _NUMBER_BELOW_A_BILLION),
        rf"(\.\d{{{scale + 1}}})0*(\d?)\d*",
        "$1$2",
    )
    rounded = F.bround(truncated.try_cast(DecimalType(scale + 11, scale + 2)), scale)
    needs_no_rounding = text.rlike(rf"\A-?\d{{1,9}}(?:\.\d{{0,{scale}}})?\z")
    return F.when(needs_no_rounding, text.try_cast(data_type)).otherwise(
        rounded.try_cast(data_type)
    )
