"""Tests for sketch error bounds and model accuracy on holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levymill import layouts
from levymill.models.class_suggestion import suggest_classes
from levymill.models.forecast import forecast_tax
from levymill.queries import catalog, estimates, build_standalone_sql
from levymill.reports.estimates import (
    estimate_active_counts,
    find_frequent_descriptions,
)
from levymill.sinks.results import read_table
from tests.support.frames import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    make_df,
    open_duckdb,
    make_input_df,
)


@pytest.fixture(scope="module")
def exact(medium_dir):
    connection = open_duckdb(medium_dir)
    return lambda query: connection.sql(build_standalone_sql(query)).fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir, exact):
    exact_rows = exact("""
        SELECT jurisdiction_code, coalesce(filing_period, 'ALL'), count(*),
               count(DISTINCT device_number), count(DISTINCT sku),
               count(DISTINCT (device_number, sku)) FILTER (sku IS NOT NULL)
        FROM sales_tax_fact WHERE jurisdiction_code IS NOT NULL AND txn_date IS NOT NULL
        GROUP BY jurisdiction_code, ROLLUP (filing_period)
    """)
    estimated_rows = sorted(
        collect_multiset(estimates.approx_active_counts(spark, medium_dir))
    )
    for actual, expected in zip(estimated_rows, sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)


def test_approx_distinct_counts_handle_high_cardinality_and_null_skus(spark):
    lines_df = spark.range(120_000).select(
        F.lit("J").alias("jurisdiction_code"),
        F.make_date(F.lit(2025), (F.col("id") % 7 + 1).cast("int"), F.lit(1)).alias(
            "txn_date"
        ),
        (F.col("id") % 50_000).cast("string").alias("device_number"),
        F.lit(None).cast("string").alias("sku"),
    )
    overall = collect_by_key(
        estimate_active_counts(lines_df), "filing_period", "device_count", "sku_count"
    )["ALL"]
    assert overall == (pytest.approx(50_000, rel=0.05), 0)


def test_approx_quantiles_are_input_values_within_rank_error(spark, medium_dir, exact):
    groups = exact("""
        SELECT product_class, filing_period, list(f.net_sales ORDER BY f.net_sales)
        FROM sales_tax_fact f JOIN normalize_orders USING (line_id) WHERE amount_ok GROUP BY ALL
    """)
    actual = {
        row[:2]: row[2:]
        for row in collect_multiset(
            estimates.approx_amount_quantiles(spark, medium_dir)
        )
    }
    assert len(actual) == len(groups)
    for product_class, period, amounts in groups:
        count, min_amount, max_amount, *quantiles = actual[product_class, period]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_frequent_description_counts_are_within_error_bounds(spark, medium_dir, exact):
    exact_counts = dict(exact("""
            SELECT description, line_count FROM unmatched_descriptions
            WHERE is_critical AND description IS NOT NULL
        """))
    line_count = sum(exact_counts.values())
    actual = estimates.approx_frequent_unmatched(spark, medium_dir)
    actual = collect_by_key(actual, "description", "estimated_lines", "total_lines")
    assert {
        text for text, count in exact_counts.items() if count >= 0.01 * line_count
    } <= set(actual)
    for text, (estimate, total_lines) in actual.items():
        assert total_lines == line_count
        assert (
            exact_counts[text]
            >= 0.005 * line_count
            >= abs(estimate - exact_counts[text])
        )


def test_finds_frequent_descriptions_in_long_tailed_data(spark):
    n = F.col("id")
    text = (
        F.when(n % 100 == 0, "common")
        .when(n % 250 == 1, "rare")
        .otherwise(n.cast("string"))
    )
    descriptions_df = spark.range(200_000, numPartitions=5).select(
        text.alias("description")
    )
    actual = collect_by_key(
        find_frequent_descriptions(descriptions_df), "description", "estimated_lines"
    )
    assert actual == {"common": pytest.approx(2_000, abs=1_000)}
    assert find_frequent_descriptions(
        descriptions_df.filter("description = ''")
    ).isEmpty()


def test_class_suggestions_are_accurate_on_holdout_skus(
    spark, medium_dir, exact, tmp_path
):
    suggestions_df = catalog.class_suggestion_model(spark, medium_dir, str(tmp_path))
    expected = exact("""
        SELECT sku, CASE WHEN class IS NULL THEN 'unlabelled' ELSE 'holdout' END, class
        FROM (SELECT sku, nullif(upper(trim(product_class, $WS)), '') AS class
              FROM catalog_refresh_merge)
        JOIN (SELECT sku, min(entry_id) AS entry FROM product_catalog GROUP BY sku) USING (sku)
        WHERE class IS NULL OR entry % 5 = 0
    """)
    rows = list(collect_multiset(suggestions_df))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    matches = [
        actual == suggested
        for _, split, actual, suggested, _ in rows
        if split == "holdout"
    ]
    reported_accuracy = read_table(spark, tmp_path, "holdout_accuracy").first().accuracy
    assert reported_accuracy == sum(matches) / len(matches) >= 0.8


def test_holdout_labels_do_not_leak_into_training(spark):
    def make_entry(entry_id, description, product_class):
        attributes = {"description": description, "product_class": product_class}
        return {
            "entry_id": entry_id,
            "sku": str(entry_id),
            "edition": "master",
        } | attributes

    training_rows = [
        make_entry(1, "mint gum", "Gum"),
        make_entry(2, "spring water", "Water"),
    ]
    scoring_rows = [
        make_entry(5, "mint gum", "Water"),
        make_entry(10, "mint gum", "Water"),
        make_entry(3, None, " "),
    ]
    suggestions_df = suggest_classes(
        make_input_df(spark, layouts.CATALOG, *training_rows, *scoring_rows)
    )
    suggested = collect_by_key(suggestions_df, "sku", "suggested_class")
    assert (suggested["5"], suggested["10"]) == ("GUM", "GUM")
    assert suggested["3"] in ("GUM", "WATER")

    single_class_df = suggest_classes(
        make_input_df(spark, layouts.CATALOG, training_rows[0], *scoring_rows)
    )
    assert collect_multiset(single_class_df, "suggested_class", "confidence") == {
        ("GUM", 1.0): 3
    }
    untrained_df = suggest_classes(make_input_df(spark, layouts.CATALOG, *scoring_rows))
    assert collect_multiset(untrained_df, "suggested_class", "confidence") == {
        (None, None): 3
    }


def test_forecast_outperforms_naive_baseline(spark, medium_dir, exact):
    rows = list(collect_multiset(estimates.tax_liability_forecast(spark, medium_dir)))
    expected = exact("""
        SELECT jurisdiction_code, month,
               coalesce(sum(line_tax) FILTER (date_trunc('month', txn_date) = month), 0),
               coalesce(sum(line_tax) FILTER (date_trunc('month', txn_date) = '2025-09-01'), 0)
        FROM (SELECT *, make_date(2025, unnest([10, 11, 12]), 1) AS month FROM sales_tax_fact)
        WHERE jurisdiction_code IS NOT NULL
        GROUP BY ALL HAVING min(txn_date) < '2025-10-01'
    """)
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(forecast >= 0 for *_, forecast in rows)
    absolute_error = sum(
        abs(forecast - float(actual)) for *_, actual, _, forecast in rows
    )
    assert absolute_error < sum(abs(naive - actual) for *_, actual, naive, _ in rows)


def test_forecast_uses_prior_year_seasonality_without_lookahead(spark):
    def make_sale(jurisdiction_code, year, month, tax):
        return jurisdiction_code, date(year, month, 15), Decimal(tax)

    steady_sales = [
        make_sale("J", 2024 + n // 12, n % 12 + 1, "10") for n in range(21)
    ] * 2
    december_sales = [make_sale("K", 2024, 12, "-5")]
    future_sales = [make_sale("J", 2025, 10, "9999"), make_sale("new", 2025, 11, "1")]
    schema = "jurisdiction_code string, txn_date date, line_tax decimal(18,2)"
    forecast_df = forecast_tax(
        make_df(spark, schema, *steady_sales, *december_sales, *future_sales)
    )
    forecasts = sorted(
        collect_multiset(forecast_df, "jurisdiction_code", "sale_month", "forecast_tax")
    )
    assert [forecast for *_, forecast in forecasts] == pytest.approx(
        [20, 20, 30, 0, 0, 0]
    )
