"""Tax calculation for sales with a resolved taxability and jurisdiction, without shuffling them."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from levymill.functions.money import (
    CENT,
    MONEY,
    RATE,
    as_decimal,
    calculate_component_tax,
    coalesce_zero,
    calculate_tax,
    round_to_cents,
    net_of_tax,
    zero,
)
from levymill.functions.taxability import (
    RETURN_COMPONENTS,
    STATE,
    applied_rate,
    due_rate,
    is_due,
    is_state,
    return_component,
)
from levymill.operators.joins import lookup_join
from levymill.operators.rates import (
    SPLIT_KEY,
    is_effective_on,
    get_valid_rates,
    with_segment,
)

COMPONENT_TAX_COLUMNS = [f"tax_{name}" for name in RETURN_COMPONENTS]
TAX_COLUMNS = [*COMPONENT_TAX_COLUMNS, "tax_total"]


def with_line_tax(lines: DataFrame) -> DataFrame:
    """Add ``applied_rate`` and ``line_tax``, rounded once, from the state and local rate."""
    rate = applied_rate(
        "taxability", F.col("state_rate") + F.col("local_rate"), "local_rate"
    )
    return lines.withColumn("applied_rate", rate).withColumn(
        "line_tax", calculate_tax("net_sales", "applied_rate")
    )


# Enough precision for any amount at any rate, but small enough for Spark to store in a long.
_UNROUNDED_TAX_TYPE = DecimalType(18, 4)


def _round_taxes(df: DataFrame) -> DataFrame:
    """Sum the four-decimal ``tax_<component>`` columns into ``tax_total``, then round all to cents.

    Each column is rounded separately, so the components' sum can differ from the total by a cent.
    """
    component_taxes = {
        name: coalesce_zero(name, _UNROUNDED_TAX_TYPE) for name in COMPONENT_TAX_COLUMNS
    }
    taxes = {**component_taxes, "tax_total": reduce(add, component_taxes.values())}
    return df.withColumns({name: round_to_cents(tax) for name, tax in taxes.items()})


def with_component_taxes(lines: DataFrame, component_rates: DataFrame) -> DataFrame:
    """Add ``TAX_COLUMNS`` and ``has_rate`` from the segments of ``rates_by_return_component``."""

    def accumulate_tax(acc: Column, rate: Column) -> Column:
        return as_decimal(
            acc + calculate_component_tax("net_sales", rate), _UNROUNDED_TAX_TYPE
        )

    def calculate_tax_due(name: str) -> Column:
        overlap_tax = F.aggregate(
            f"overlap_{name}", zero(_UNROUNDED_TAX_TYPE), accumulate_tax
        )
        tax = F.coalesce(
            overlap_tax,
            calculate_component_tax("net_sales", f"rate_{name}", _UNROUNDED_TAX_TYPE),
        )
        return F.when(is_due("taxability", to_state=name == STATE), tax)

    component_taxes = {
        f"tax_{name}": calculate_tax_due(name) for name in RETURN_COMPONENTS
    }
    taxed_lines = _round_taxes(
        with_segment(lines, component_rates).withColumns(component_taxes)
    )
    has_rate = F.col("valid_from").isNotNull().alias("has_rate")
    return taxed_lines.select(*lines.drop("has_rate").columns, has_rate, *TAX_COLUMNS)


def expand_by_rate(lines: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Join each line to every rate in effect on its date, adding a four-decimal ``component_tax``."""
    expanded = lookup_join(
        lines,
        get_valid_rates(rates),
        "jurisdiction_code",
        where=is_effective_on("txn_date"),
        how=how,
    )
    rate = due_rate("taxability", "rate", to_state=is_state("component"))
    return expanded.withColumn(
        "component_tax", calculate_component_tax("net_sales", rate)
    )


def pivot_components(expanded: DataFrame, line_columns: Sequence[str]) -> DataFrame:
    """Pivot long-format rows into one row per line with ``TAX_COLUMNS``.

    This is meant for data already in long format, and is the only step here that needs a shuffle.
    ``line_columns`` must uniquely identify a line. Conditional sums allow partial aggregation
    before that shuffle; Spark's ``pivot`` would shuffle by line and component, then again by line.
    """
    aggregations = [
        F.sum(F.when(F.col("tax_column") == name, F.col("component_tax"))).alias(name)
        for name in COMPONENT_TAX_COLUMNS
    ]
    pivoted = (
        expanded.withColumn(
            "tax_column", F.concat(F.lit("tax_"), return_component("component"))
        )
        .groupBy(*line_columns)
        .agg(*aggregations)
    )
    return _round_taxes(pivoted)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _component_share(component: Column) -> Column:
    """Return a component's floored share of ``tax_cents``, in a struct that sorts by remainder.

    The cents are divided by the total weight before being multiplied by the component's weight, to
    avoid 64-bit overflow.
    """
    cents = F.col("tax_cents")
    weight = component["weight"]
    total_weight = F.col("total_weight")
    base_share = _integer_divide(cents, total_weight) * weight
    residual = cents % total_weight * weight
    remainder = F.pmod(residual, total_weight)
    return F.struct(
        (-remainder).alias("shortfall"),
        component["component"].alias("component"),
        component["rate"].alias("rate"),
        (base_share + _integer_divide(residual - remainder, total_weight)).alias(
            "cents"
        ),
    )


def allocate_line_tax(fact: DataFrame, split_weights: DataFrame) -> DataFrame:
    """Allocate ``line_tax`` across its segment's components, in whole cents that sum to it exactly.

    Uses the largest remainder method: each component gets its proportional share rounded down, and
    the leftover cents go to the largest remainders, with ties broken by name. Returns one row per
    line and component with ``component_rate`` and ``component_tax``; a line without rates keeps one
    row with a null component.
    """
    leftover_cents = F.aggregate(
        "shares", F.col("tax_cents"), lambda acc, share: acc - share["cents"]
    )
    ranked = (
        lookup_join(fact, split_weights, SPLIT_KEY)
        .withColumn("tax_cents", (F.abs("line_tax") * 100).cast("long"))
        .withColumn("shares", F.sort_array(F.transform("components", _component_share)))
        .withColumn("leftover", leftover_cents)
        .select("*", F.posexplode_outer("shares").alias("rank", "share"))
    )
    allocated_cents = F.col("share.cents") + (F.col("rank") < F.col("leftover")).cast(
        "long"
    )
    signed_cent = F.when(F.col("line_tax") < 0, -CENT).otherwise(CENT)
    return ranked.select(
        *fact.columns,
        "share.component",
        coalesce_zero("share.rate", RATE).alias("component_rate"),
        coalesce_zero(allocated_cents * signed_cent).alias("component_tax"),
    )


def with_backed_out_tax(sales: DataFrame, rate_column: str) -> DataFrame:
    """Split each tax-inclusive ``gross`` price into ``true_sales`` and ``sales_tax_computed``."""
    gross = F.col("gross")
    is_taxed = F.col(rate_column) > 0
    sales_with_net = sales.withColumns(
        {
            "taxable_gross": coalesce_zero(F.when(is_taxed, gross)),
            "nontax_gross": coalesce_zero(F.when(~is_taxed, gross)),
            "true_sales": net_of_tax(gross, rate_column),
        }
    )
    return sales_with_net.withColumn(
        "sales_tax_computed", (gross - F.col("true_sales")).cast(MONEY)
    )
