"""Point-in-time resolution of device placements.

The machine map is maintained manually, so its date ranges have overlaps, duplicates and gaps. It is
resolved once into non-overlapping intervals, so each sale matches exactly one interval and needs no
aggregation after the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import single_distinct_value
from levymill.functions.labels import first_matching_label
from levymill.functions.periods import OPEN_END, OPEN_START, to_epoch_day
from levymill.operators.joins import lookup_join

BY_CODE = "code"
BY_ZIP = "zip"
CONFLICT = "conflict"
UNRESOLVED = "unresolved"
NO_PLACEMENT = "no_placement"
UNKNOWN_DEVICE = "unknown_device"

# Sentinel epoch day for sales without a date. Only placements unbounded at both ends cover it.
UNDATED = OPEN_START - 1


def placement_day_bounds() -> tuple[Column, Column]:
    """Return the first and last epoch day of a machine-map row, treating null as unbounded."""
    return to_epoch_day("effective_from", OPEN_START), to_epoch_day(
        "effective_to", OPEN_END
    )


def with_zip_fallback(
    machine_map: DataFrame, jurisdictions: DataFrame | None
) -> DataFrame:
    """Add ``named_code``: the placement's jurisdiction code, falling back to a lookup by ZIP.

    The ZIP must belong to exactly one jurisdiction. The fallback is disabled if ``jurisdictions``
    is None.
    """
    if jurisdictions is None:
        return machine_map.withColumn("named_code", F.col("jurisdiction_code"))
    zip_lookup = (
        jurisdictions.select("jurisdiction_code", F.explode("zips").alias("zip"))
        .groupBy("zip")
        .agg(single_distinct_value("jurisdiction_code").alias("named_code"))
    )
    return lookup_join(
        machine_map, zip_lookup, "zip", spread_by=["device_number"]
    ).withColumn("named_code", F.coalesce("jurisdiction_code", "named_code"))


def _get_change_points(placements: DataFrame) -> DataFrame:
    """Return each day a device's placements change, with the latest end of those starting then.

    There is one row per device, day and jurisdiction code, so a device's row count is bounded by
    the calendar no matter how often it appears in the machine map.
    """
    first_day, last_day = placement_day_bounds()
    is_unbounded = F.col("effective_from").isNull() & F.col("effective_to").isNull()
    first_day = F.when(is_unbounded, UNDATED).otherwise(first_day)
    is_start = (F.col("day") == first_day) & (first_day <= last_day)
    has_code = F.col("jurisdiction_code").isNotNull()
    return (
        placements.withColumn(
            "day", F.explode(F.array(F.lit(UNDATED), first_day, last_day + 1))
        )
        .filter(F.col("day") <= OPEN_END)
        .groupBy(
            "device_number", "day", F.when(is_start, F.col("named_code")).alias("code")
        )
        .agg(
            F.max(F.when(is_start, last_day)).alias("reach"),
            F.max(F.when(is_start & has_code, last_day)).alias("coded_reach"),
        )
    )


def _resolve_jurisdictions(change_points: DataFrame) -> DataFrame:
    """Resolve the jurisdiction at each change point in one sweep-line pass, avoiding a self-join.

    ``leader`` is the latest-ending placement among those that have started and have a jurisdiction.
    If only one jurisdiction is in effect, it must be that placement's. A placement with a different
    jurisdiction causes a conflict until the earlier of the two end dates.
    """
    device_window = Window.partitionBy("device_number").orderBy("day", "code")
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day, code = F.col("day"), F.col("code")
    candidate = F.when(code.isNotNull(), F.struct("reach", "code"))
    conflict_end = F.when(F.col("rival.code") != code, F.least("rival.reach", "reach"))

    running_state = change_points.withColumn(
        "rival", F.max(candidate).over(preceding_window)
    ).select(
        "device_number",
        "day",
        F.max(candidate).over(running_window).alias("leader"),
        F.max(conflict_end).over(running_window).alias("contested_until"),
        F.max("coded_reach").over(running_window).alias("coded_until"),
        F.max("reach").over(running_window).alias("placed_until"),
        F.lead("day").over(device_window).alias("next_day"),
    )
    resolved_by = first_matching_label(
        {
            CONFLICT: F.col("contested_until") >= day,
            BY_CODE: F.col("coded_until") >= day,
            BY_ZIP: F.col("leader.reach") >= day,
            UNRESOLVED: F.col("placed_until") >= day,
        },
        otherwise=NO_PLACEMENT,
    )
    return running_state.filter(~day.eqNullSafe(F.col("next_day"))).select(
        "device_number",
        day.alias("stay_from"),
        F.when(resolved_by.isin(BY_CODE, BY_ZIP), F.col("leader.code")).alias(
            "jurisdiction_code"
        ),
        resolved_by.alias("resolved_by"),
    )


def build_device_intervals(
    machine_map: DataFrame, jurisdictions: DataFrame | None = None
) -> DataFrame:
    """Split each device's full timeline into non-overlapping intervals with one resolution each.

    ``stay_from`` and ``stay_to`` are inclusive epoch days. Periods without a placement also get
    intervals. Pass ``jurisdictions`` to fall back to the ZIP when the code is missing.
    """
    placements = machine_map.filter(F.col("device_number").isNotNull())
    resolved = _resolve_jurisdictions(
        _get_change_points(with_zip_fallback(placements, jurisdictions))
    )

    device_window = Window.partitionBy("device_number").orderBy("stay_from")
    resolution = F.struct("jurisdiction_code", "resolved_by")
    return (
        resolved.withColumn(
            "continues", resolution.eqNullSafe(F.lag(resolution).over(device_window))
        )
        .filter(~F.col("continues"))
        .withColumn(
            "stay_to", F.lead("stay_from", default=OPEN_END + 1).over(device_window) - 1
        )
        .drop("continues")
    )


def filter_placed_intervals(intervals: DataFrame) -> DataFrame:
    """Return the intervals during which at least one placement is in effect."""
    return intervals.filter(
        (F.col("resolved_by") != NO_PLACEMENT) & (F.col("stay_to") > UNDATED)
    )


def placement_timeline(intervals: DataFrame) -> DataFrame:
    """Return the intervals that have a placement as date ranges, with null for unbounded ends."""
    first_day = F.col("stay_from")
    last_day = F.col("stay_to")
    return filter_placed_intervals(intervals).select(
        "device_number",
        F.when(first_day > OPEN_START, F.date_from_unix_date(first_day)).alias(
            "valid_from"
        ),
        F.when(last_day < OPEN_END, F.date_from_unix_date(last_day)).alias("valid_to"),
        "jurisdiction_code",
        "resolved_by",
    )


def with_jurisdiction(
    sales: DataFrame,
    intervals: DataFrame,
    device: str = "device_number",
    day: str = "txn_date",
) -> DataFrame:
    """Add the ``jurisdiction_code`` as of the sale date, and its ``resolved_by`` status."""
    in_interval = to_epoch_day(day, UNDATED).between(
        F.col("stay_from"), F.col("stay_to")
    )
    intervals = intervals.withColumnRenamed("device_number", device)
    return (
        lookup_join(sales, intervals, device, where=in_interval)
        .drop("stay_from", "stay_to")
        .fillna({"resolved_by": UNKNOWN_DEVICE})
    )


def get_placements_as_of(machine_map: DataFrame, day: date) -> DataFrame:
    """Return each device's jurisdiction and ZIP as of ``day``; conflicting values become null."""
    return (
        machine_map.filter(F.col("device_number").isNotNull())
        .filter(F.unix_date(F.lit(day)).between(*placement_day_bounds()))
        .groupBy("device_number")
        .agg(
            single_distinct_value("jurisdiction_code").alias("jurisdiction_code"),
            single_distinct_value("zip").alias("zip"),
        )
    )
