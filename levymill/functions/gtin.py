"""Normalization and validation of Global Trade Item Numbers (product barcodes)."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName
from levymill.functions.text import trim

GTIN_LENGTH = 14


def canonical_gtin(text: ColumnOrName) -> Column:
    """Zero-pad an 8- to 14-digit barcode to 14 digits. Return null if malformed or all zeros."""
    digits = trim(text)
    return F.when(
        digits.rlike(r"\A(?!0+\z)\d{8,14}\z"), F.lpad(digits, GTIN_LENGTH, "0")
    )


def has_valid_check_digit(gtin: ColumnOrName) -> Column:
    """Check that a canonical GTIN's digits, weighted 3, 1, 3, 1, ..., sum to a multiple of 10."""
    weighted_digits = [
        F.substring(gtin, index + 1, 1).cast("int") * (1 if index % 2 else 3)
        for index in range(GTIN_LENGTH)
    ]
    return reduce(add, weighted_digits) % 10 == 0
