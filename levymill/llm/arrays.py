"""Array expressions that Spark lacks, implemented with built-in functions only."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal column with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Appending to an accumulator would copy it for every element. Instead, each pass doubles the
    range that an element covers, so the number of passes is logarithmic in the array length.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def run_scan(initial: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return let(values, run_scan)
