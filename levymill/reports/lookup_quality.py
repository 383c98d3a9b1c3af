"""Data quality checks for manually maintained lookup tables. A valid table yields no rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.aggregates import single_distinct_value
from levymill.functions.labels import explode_matching_labels
from levymill.functions.taxability import TAXABILITIES
from levymill.functions.text import normalize_key, is_blank, trimmed_or_null
from levymill.operators.joins import lookup_join
from levymill.operators.placements import placement_day_bounds
from levymill.operators.sku_classes import CONFLICT, MATCHED, sku_classes
from levymill.sources.imports import build_header_mapping


def find_policy_issues(policy_map: DataFrame) -> DataFrame:
    """Find blank or duplicate classes and conflicting or invalid values in the taxability map."""
    taxability = F.col("assumed_taxability")
    has_key = F.col("class_category").isNotNull()
    class_stats = policy_map.groupBy("class_category").agg(
        F.count("*").alias("rows"),
        F.count_if(taxability.isNull() | ~taxability.isin(*TAXABILITIES)).alias(
            "bad_rows"
        ),
        ((F.count(taxability) > 0) & single_distinct_value(taxability).isNull()).alias(
            "disagrees"
        ),
    )
    issues = {
        "BLANK_KEY": ~has_key,
        "DUPLICATE_KEY": has_key & (F.col("rows") > 1),
        "CONFLICT": has_key & F.col("disagrees"),
        "BAD_TAXABILITY": F.col("bad_rows") > 0,
    }
    invalid_count = F.when(F.col("issue") == "BAD_TAXABILITY", F.col("bad_rows"))
    return class_stats.withColumn("issue", explode_matching_labels(issues)).select(
        "class_category", "issue", F.coalesce(invalid_count, "rows").alias("row_count")
    )


def find_rate_issues(rates: DataFrame) -> DataFrame:
    """Find invalid rate rows. ``issue_from`` and ``issue_to`` bound each gap or overlap."""
    start = F.col("rate_effective_from")
    end = F.col("rate_effective_to")
    rate = F.col("rate")
    missing_key = F.col("jurisdiction_code").isNull() | is_blank("component")
    is_comparable = ~missing_key & (start <= end)
    preceding_window = (
        Window.partitionBy("jurisdiction_code", normalize_key("component"))
        .orderBy(start, end, rate, "component")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.col("reach")
    issues = {
        "MISSING_KEY": missing_key,
        "MISSING_BOUND": start.isNull() | end.isNull(),
        "REVERSED": start > end,
        "BAD_RATE": rate.isNull() | (rate < 0) | (rate >= 1),
        "DUPLICATE": F.col("count") > 1,
        "OVERLAP": is_comparable & (start <= prev_max_end),
        "GAP": is_comparable & (F.datediff(start, prev_max_end) > 1),
    }
    overlap = F.col("issue") == "OVERLAP"
    gap = F.col("issue") == "GAP"
    return (
        rates.groupBy(*layouts.RATES.columns)
        .count()
        .withColumn("reach", F.max(F.when(is_comparable, end)).over(preceding_window))
        .withColumn("issue", explode_matching_labels(issues))
        .select(
            *layouts.RATES.columns,
            "issue",
            F.when(overlap, start)
            .when(gap, F.date_add(prev_max_end, 1))
            .alias("issue_from"),
            F.when(overlap, F.least(end, prev_max_end))
            .when(gap, F.date_sub(start, 1))
            .alias("issue_to"),
        )
    )


def _get_adjacent_placement_bounds(placements: DataFrame) -> DataFrame:
    """Return the row count, latest preceding end and next start for each device and start day.

    Aggregating by start day first limits each window partition to one row per calendar day,
    regardless of how many rows the device has.
    """
    device_window = Window.partitionBy("device_number").orderBy("first_day")
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        placements.filter(F.col("first_day") <= F.col("last_day"))
        .groupBy("device_number", "first_day")
        .agg(F.count("*").alias("starters"), F.max("last_day").alias("reach"))
        .withColumn("reach", F.max("reach").over(preceding_window))
        .withColumn("next_start", F.lead("first_day").over(device_window))
    )


def find_placement_issues(
    machine_map: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Find machine-map issues such as invalid or overlapping date ranges and bad codes or ZIPs."""
    columns = layouts.MACHINE_MAP.columns
    day_bounds = dict(
        zip(("first_day", "last_day"), placement_day_bounds(), strict=True)
    )
    placements = machine_map.groupBy(*columns).count().withColumns(day_bounds)
    known_codes = jurisdictions.select(
        "jurisdiction_code", "zips", F.lit(True).alias("is_known")
    )
    placements = lookup_join(
        placements,
        _get_adjacent_placement_bounds(placements),
        ["device_number", "first_day"],
        spread_by=columns,
    )
    placements = lookup_join(
        placements, known_codes, "jurisdiction_code", spread_by=columns
    )

    first_day = F.col("first_day")
    last_day = F.col("last_day")
    code = F.col("jurisdiction_code")
    zip_matches = F.array_contains("zips", F.col("zip")).eqNullSafe(True)
    has_overlap = (
        (F.col("starters") > 1)
        | (F.col("reach") >= first_day)
        | (F.col("next_start") <= last_day)
    )
    issues = {
        "NO_DEVICE": F.col("device_number").isNull(),
        "DUPLICATE": F.col("count") > 1,
        "REVERSED": first_day > last_day,
        "NO_CODE": code.isNull(),
        "UNKNOWN_CODE": code.isNotNull() & F.col("is_known").isNull(),
        "ZIP_MISMATCH": F.col("is_known") & F.col("zip").isNotNull() & ~zip_matches,
        "OVERLAP": (first_day <= last_day) & has_overlap,
        "GAP": (first_day <= last_day) & (F.col("reach") < first_day - 1),
    }
    return placements.select(*columns, explode_matching_labels(issues).alias("issue"))


def find_sku_sheet_issues(sheet: DataFrame, sku_taxability: DataFrame) -> DataFrame:
    """Find inconsistencies within the SKU sheet and mismatches with the catalog or policy."""
    is_valid = normalize_key("assumed_taxability").isin(
        *[name.lower() for name in TAXABILITIES]
    )
    flags = (
        sheet.filter(F.col("sku").isNotNull())
        .groupBy(*sheet.columns)
        .count()
        .groupBy("sku")
        .agg(
            F.bool_or(F.col("count") > 1).alias("is_repeated"),
            F.bool_or(is_blank("product_class")).alias("lacks_class"),
            F.bool_or(~is_valid.eqNullSafe(True)).alias("is_misspelled"),
        )
    )
    status = F.col("match_status")
    skus = (
        flags.join(sku_classes(sheet), "sku")
        .join(sku_taxability, "sku", "full")
        .withColumn("sheet_taxability", F.when(status == MATCHED, F.col("taxability")))
        .withColumnRenamed("assumed_taxability_final", "policy_taxability")
    )
    issues = {
        "DUPLICATE": F.col("is_repeated"),
        "CONFLICT": status == CONFLICT,
        "NO_CLASS": F.col("lacks_class"),
        "BAD_TAXABILITY": F.col("is_misspelled"),
        "NOT_IN_SHEET": status.isNull(),
        "NOT_IN_CATALOG": F.col("policy_taxability").isNull(),
        "POLICY_MISMATCH": F.col("sheet_taxability") != F.col("policy_taxability"),
    }
    return skus.select(
        "sku",
        explode_matching_labels(issues).alias("issue"),
        "sheet_taxability",
        "policy_taxability",
    )


def column_map_issues(column_map: DataFrame) -> DataFrame:
    """Find column mappings with a blank header or an ambiguous or unknown target."""
    vendor_columns = [field.name for field in layouts.VENDOR_FIELDS]
    ambiguous_headers = (
        build_header_mapping(column_map)
        .filter(F.col("target_header").isNull())
        .select(F.col("raw_header").alias("ambiguous_header"))
    )
    issues = {
        "BLANK": is_blank("raw_header") | is_blank("target_header"),
        "CONFLICT": F.col("ambiguous_header").isNotNull() & ~is_blank("target_header"),
        "UNKNOWN_TARGET": ~trimmed_or_null("target_header").isin(vendor_columns),
    }
    return (
        column_map.distinct()
        .join(
            ambiguous_headers,
            trimmed_or_null("raw_header") == F.col("ambiguous_header"),
            "left",
        )
        .select(*column_map.columns, explode_matching_labels(issues).alias("issue"))
    )
