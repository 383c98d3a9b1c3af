"""Effective-dated tax rates, reshaped so that a sale matches at most one row.

Joining sales directly to the rate table would fan out each sale to one row per component, and
re-aggregating would shuffle all sales. Instead, the rate table is split into non-overlapping
segments, and the component data that calculations need is denormalized onto each segment.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions import ColumnOrName, as_column
from levymill.functions.money import RATE, coalesce_zero
from levymill.functions.taxability import (
    RETURN_COMPONENTS,
    TAXABILITIES,
    due_rate,
    is_state,
    return_component,
)
from levymill.functions.text import normalize_key, trimmed_or_null
from levymill.operators.joins import lookup_join

SEGMENT_KEY = ["jurisdiction_code", "valid_from", "valid_to"]
SPLIT_KEY = ["jurisdiction_code", "valid_from", "taxability"]
UNNAMED = "unnamed"


def is_effective_on(day: ColumnOrName) -> Column:
    """Check whether ``day`` is in a rate's inclusive date range. Null bounds or days never match."""
    return as_column(day).between(
        F.col("rate_effective_from"), F.col("rate_effective_to")
    )


def in_segment(day: ColumnOrName) -> Column:
    """Check whether ``day`` is in a timeline segment's inclusive date range."""
    return as_column(day).between(F.col("valid_from"), F.col("valid_to"))


def get_valid_rates(rates: DataFrame) -> DataFrame:
    """Return the distinct rate rows that have a jurisdiction and cover at least one day.

    The result is partitioned by jurisdiction, so downstream steps need no further shuffle.
    """
    is_valid = F.col("jurisdiction_code").isNotNull() & is_effective_on(
        "rate_effective_from"
    )
    return rates.filter(is_valid).repartition("jurisdiction_code").distinct()


def _rate_sum(rate: Column) -> Column:
    return coalesce_zero(F.sum(rate), RATE)


def rate_timeline(rates: DataFrame) -> DataFrame:
    """Build non-overlapping segments per jurisdiction with their state, local and total rates.

    Each rate row adds its rate on its start date and subtracts it the day after its end date, so
    the cumulative sums give the rates in effect. Overlapping rows are summed, and dates with no
    rate row are omitted.
    """
    boundaries = F.array(
        F.struct(
            F.col("rate_effective_from").alias("valid_from"), F.lit(1).alias("step")
        ),
        F.struct(
            F.date_add("rate_effective_to", 1).alias("valid_from"),
            F.lit(-1).alias("step"),
        ),
    )
    rate_delta = F.col("step") * F.col("rate")
    changes = (
        get_valid_rates(rates)
        .select("*", F.inline(boundaries))
        .groupBy("jurisdiction_code", "valid_from")
        .agg(
            F.sum(F.when(is_state("component"), rate_delta)).alias("state_rate"),
            F.sum(F.when(~is_state("component"), rate_delta)).alias("local_rate"),
            F.sum(rate_delta).alias("total_rate"),
            F.sum("step").alias("rate_rows"),
        )
    )
    jurisdiction_window = Window.partitionBy("jurisdiction_code").orderBy("valid_from")
    return changes.select(
        "jurisdiction_code",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(jurisdiction_window), 1).alias("valid_to"),
        *[
            coalesce_zero(F.sum(name).over(jurisdiction_window), RATE).alias(name)
            for name in ("state_rate", "local_rate", "total_rate")
        ],
        F.sum("rate_rows").over(jurisdiction_window).alias("rate_rows"),
    ).filter(F.col("rate_rows") > 0)


def get_rates_as_of(rates: DataFrame, day: date) -> DataFrame:
    """Return each jurisdiction's local and combined rate as of ``day``."""
    return (
        get_valid_rates(rates.filter(is_effective_on(F.lit(day))))
        .groupBy("jurisdiction_code")
        .agg(
            _rate_sum(F.when(~is_state("component"), F.col("rate"))).alias(
                "local_rate"
            ),
            _rate_sum(F.col("rate")).alias("combined_rate"),
        )
    )


def join_segment_rates(timeline: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each timeline segment to the rate rows in effect during it."""
    return (
        timeline.select(*SEGMENT_KEY)
        .join(get_valid_rates(rates), "jurisdiction_code")
        .filter(is_effective_on("valid_from"))
        .select(*SEGMENT_KEY, "component", coalesce_zero("rate", RATE).alias("rate"))
    )


def rates_by_return_component(segment_rates: DataFrame) -> DataFrame:
    """Pivot each segment's rates into one ``rate_<component>`` column per tax return component.

    Missing components are null. Overlapping rows for one component must be rounded separately, so
    their rates are also collected in ``overlap_<component>``, which is null otherwise.
    """
    aggregations = []
    for name in RETURN_COMPONENTS:
        component_rates = F.collect_list(
            F.when(F.col("component") == name, F.col("rate"))
        )
        aggregations.append(F.array_max(component_rates).alias(f"rate_{name}"))
        aggregations.append(
            F.when(F.size(component_rates) > 1, component_rates).alias(
                f"overlap_{name}"
            )
        )
    mapped_rates = segment_rates.withColumn("component", return_component("component"))
    return mapped_rates.groupBy(*SEGMENT_KEY).agg(*aggregations)


def split_weights(segment_rates: DataFrame) -> DataFrame:
    """Compute the weights for allocating a line's tax to components, per segment and taxability.

    ``components`` has one entry per distinct name, with the ``rate`` due and that rate scaled to an
    integer ``weight``. Weights are signed so that their sum, ``total_weight``, is positive.
    """
    rate = due_rate("taxability", "rate", to_state=is_state("component"))
    component_name = F.coalesce(normalize_key("component"), F.lit(UNNAMED))
    total_weight = F.col("total_weight")

    def normalize_sign(component: Column) -> Column:
        sign = F.when(total_weight < 0, -1).otherwise(1)
        return component.withField("weight", component["weight"] * sign)

    return (
        segment_rates.withColumn("taxability", F.explode(F.lit(list(TAXABILITIES))))
        .groupBy(*SPLIT_KEY, component_name.alias("component"))
        .agg(_rate_sum(rate).alias("rate"))
        .withColumn("weight", (F.col("rate") * 10**RATE.scale).cast("long"))
        .groupBy(*SPLIT_KEY)
        .agg(
            F.collect_list(F.struct("component", "rate", "weight")).alias("components"),
            F.sum("weight").alias("total_weight"),
        )
        .withColumn("components", F.transform("components", normalize_sign))
        .withColumn("total_weight", F.greatest(F.abs(total_weight), F.lit(1)))
    )


def waived_rates(segment_rates: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Return the state and local rates a jurisdiction waives, per segment and product class."""
    exemptions = (
        jurisdictions.select("jurisdiction_code", F.inline("exemptions"))
        .select(
            "jurisdiction_code",
            F.upper(trimmed_or_null("class_category")).alias("class_category"),
            normalize_key("component").alias("component"),
        )
        .dropna()
        .distinct()
    )
    return (
        segment_rates.withColumn("component", normalize_key("component"))
        .join(exemptions, ["jurisdiction_code", "component"])
        .groupBy("jurisdiction_code", "valid_from", "class_category")
        .agg(
            _rate_sum(F.when(is_state("component"), F.col("rate"))).alias(
                "waived_state_rate"
            ),
            _rate_sum(F.when(~is_state("component"), F.col("rate"))).alias(
                "waived_local_rate"
            ),
        )
    )


def with_segment(
    sales: DataFrame, segments: DataFrame, day: str = "txn_date"
) -> DataFrame:
    """Add or overwrite the columns of the segment covering each sale date; null if none matches."""
    sales = sales.drop(*set(segments.columns) - {"jurisdiction_code"})
    return lookup_join(sales, segments, "jurisdiction_code", where=in_segment(day))


def with_rates(
    sales: DataFrame, timeline: DataFrame, day: str = "txn_date"
) -> DataFrame:
    """Add the rates as of the sale date. Unmatched sales get zero rates and ``has_rate`` false."""
    rate_columns = {
        name: coalesce_zero(name, RATE)
        for name in ("state_rate", "local_rate", "total_rate")
    }
    joined = with_segment(sales, timeline.drop("rate_rows"), day)
    return joined.withColumns(
        {"has_rate": F.col("valid_from").isNotNull(), **rate_columns}
    )
