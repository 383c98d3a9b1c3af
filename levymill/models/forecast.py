"""Forecast monthly tax per jurisdiction for cash reserve planning.

The forecast is a level multiplied by a seasonal index. The level is the jurisdiction's
exponentially smoothed monthly tax since its first sale. The index is the ratio of the same month's
volume last year to the smoothed volume as of one year before the cutoff. It is pooled across all
jurisdictions and uses line counts instead of dollars, because most jurisdictions are small and a
single mistyped amount can dominate a month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import total
from levymill.functions.money import safe_divide
from levymill.storage import materialize

CUTOFF_DATE = date(2025, 10, 1)
# Weight of each month relative to the next. Backtest results are flat between 0.5 and 0.7.
DECAY = 0.6
# Clamp the seasonal index so that a few outlier lines from last year cannot distort the forecast.
INDEX_BOUNDS = (0.5, 2.0)


def _decay_weight(age: Column, decay: float) -> Column:
    """Return the weight of a past month, otherwise null. Uses decimal for deterministic sums."""
    return F.when(age >= 1, F.pow(F.lit(decay), age - 1).cast("decimal(9,8)"))


def _fit_pooled_model(
    monthly_totals: DataFrame, horizon: int, decay: float
) -> DataFrame:
    """Return one row with the past months' ``ages`` and a seasonal ``index`` per forecast month."""
    age, line_count = F.col("age"), F.col("lines")
    prior_year_weight = _decay_weight(age - 12, decay)
    prior_year_level = safe_divide(
        F.sum(prior_year_weight * line_count), F.sum(prior_year_weight)
    )
    lower_bound, upper_bound = map(F.lit, INDEX_BOUNDS)

    def seasonal_index(months_ahead: int) -> Column:
        ratio = safe_divide(
            F.sum(F.when(age == 12 - months_ahead, line_count)), prior_year_level
        )
        return F.least(
            F.greatest(F.coalesce(ratio, F.lit(1.0)), lower_bound), upper_bound
        )

    volume = (
        monthly_totals.filter(age >= 1)
        .groupBy(age)
        .agg(F.sum(line_count).alias("lines"))
    )
    return volume.agg(
        F.struct(
            F.sort_array(F.collect_list(age)).alias("ages"),
            F.array(*map(seasonal_index, range(horizon))).alias("index"),
        )
    )


def forecast_tax(
    filing_fact: DataFrame,
    cutoff: date = CUTOFF_DATE,
    horizon: int = 3,
    decay: float = DECAY,
) -> DataFrame:
    """Compute ``forecast_tax`` per jurisdiction for ``horizon`` months starting at ``cutoff``.

    ``cutoff`` must be the first day of a month, and only earlier sales are used for fitting. For
    evaluation, ``actual_tax`` is the observed tax for each month and ``naive_tax`` is a baseline
    equal to the tax for the last month before the cutoff.
    """
    age_months = (
        (cutoff.year - F.year("txn_date")) * 12 + cutoff.month - F.month("txn_date")
    )
    monthly_totals = materialize(
        filing_fact.dropna(subset=["jurisdiction_code", "txn_date"])
        .groupBy("jurisdiction_code", age_months.alias("age"))
        .agg(F.count("*").alias("lines"), total("line_tax").alias("tax"))
    )
    age, offset = F.col("age"), F.col("ahead")
    actuals = F.array(*[total("tax", where=age == -step) for step in range(horizon)])
    history_ages = F.filter(
        "pooled.ages", lambda month_age: month_age <= F.col("first_age")
    )
    total_weight = F.aggregate(
        history_ages,
        F.lit(0.0),
        lambda acc, month_age: acc + _decay_weight(month_age, decay),
    )
    level = safe_divide("weighted_tax", total_weight)
    return (
        monthly_totals.groupBy("jurisdiction_code")
        .agg(
            F.sum(_decay_weight(age, decay) * F.col("tax")).alias("weighted_tax"),
            F.max(age).alias("first_age"),
            total("tax", where=age == 1).alias("naive_tax"),
            actuals.alias("outcomes"),
        )
        .filter(F.col("weighted_tax").isNotNull())
        .withColumn(
            "pooled", _fit_pooled_model(monthly_totals, horizon, decay).scalar()
        )
        .select("*", F.posexplode("outcomes").alias("ahead", "actual_tax"))
        .select(
            "jurisdiction_code",
            F.add_months(F.lit(cutoff), offset).alias("sale_month"),
            "actual_tax",
            "naive_tax",
            F.greatest(level * F.get("pooled.index", offset), F.lit(0.0)).alias(
                "forecast_tax"
            ),
        )
    )
