"""Acceptance checks that finance uses to sign off on a build."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.aggregates import tally, total
from levymill.functions.labels import first_matching_label
from levymill.functions.money import RATE, safe_divide
from levymill.functions.periods import filing_period, quarter_end
from levymill.functions.taxability import EXEMPT, LOCAL_ONLY, TAXABLE, applied_rate
from levymill.functions.text import clean_description, normalize_key
from levymill.operators.joins import lookup_join
from levymill.operators.policy import taxability_map
from levymill.operators.rates import with_segment
from levymill.operators.tax import allocate_line_tax
from levymill.plans.books import Books
from levymill.reports import lookup_quality
from levymill.reports.coverage import is_covered, meets_coverage_threshold
from levymill.reports.reconciliation import filing_parity
from levymill.storage import materialize


class Sentinel(NamedTuple):
    """A reference jurisdiction with known rates, used to sanity-check a build."""

    jurisdiction_code: str
    full_rate: Decimal
    local_only_rate: Decimal


SENTINELS = (
    Sentinel("80104", Decimal("0.081"), Decimal("0.052")),
    Sentinel("80124", Decimal("0.075"), Decimal("0.046")),
)
SIGN_OFF_QUARTER = "2025_Q4"


def _expected_rates_struct(sentinel: Sentinel) -> Column:
    return F.struct(
        F.lit(sentinel.jurisdiction_code).alias("jurisdiction_code"),
        F.lit(sentinel.full_rate).cast(RATE).alias("full_rate"),
        F.lit(sentinel.local_only_rate).cast(RATE).alias("local_only_rate"),
    )


def _expected_rate(taxability: Column) -> Column:
    return applied_rate(taxability, "expected.full_rate", "expected.local_only_rate")


def aggregate_by_rate(filing_fact: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate by quarter, jurisdiction, taxability, applied rate and any ``extra_keys``."""
    return filing_fact.groupBy(
        quarter_end("txn_date").alias("quarter_end"),
        "jurisdiction_code",
        "taxability",
        "applied_rate",
        *extra_keys,
    ).agg(
        F.count("*").alias("line_count"),
        total("net_sales").alias("net_sales"),
        total("line_tax").alias("tax_due"),
    )


def sentinel_audit(
    rate_totals: DataFrame,
    timeline: DataFrame,
    sentinels: Sequence[Sentinel] = SENTINELS,
) -> DataFrame:
    """Validate each sentinel's timeline and applied rates against its expected rates, per quarter.

    ``rate_totals`` is the output of ``aggregate_by_rate``. Each sentinel is audited for every
    quarter with sales in any jurisdiction.
    """
    in_jurisdiction = F.col("jurisdiction_code") == F.col("expected.jurisdiction_code")
    rate_mismatch = F.col("applied_rate") != _expected_rate(F.col("taxability"))
    quarterly_totals = (
        rate_totals.filter(F.col("quarter_end").isNotNull())
        .withColumn(
            "expected", F.explode(F.array(*map(_expected_rates_struct, sentinels)))
        )
        .groupBy("expected", "quarter_end")
        .agg(
            tally("line_count", where=in_jurisdiction).alias("line_count"),
            tally("line_count", where=in_jurisdiction & rate_mismatch).alias(
                "off_rate_lines"
            ),
            total("net_sales", where=in_jurisdiction).alias("net_sales"),
            total("tax_due", where=in_jurisdiction).alias("tax_due"),
        )
        .withColumn("jurisdiction_code", F.col("expected.jurisdiction_code"))
    )
    passed = (
        F.col("total_rate").eqNullSafe(F.col("expected.full_rate"))
        & F.col("local_rate").eqNullSafe(F.col("expected.local_only_rate"))
        & (F.col("off_rate_lines") == 0)
    )
    return with_segment(quarterly_totals, timeline, day="quarter_end").select(
        "jurisdiction_code",
        filing_period("quarter_end").alias("filing_period"),
        F.col("total_rate").alias("full_rate"),
        F.col("local_rate").alias("local_only_rate"),
        "line_count",
        "off_rate_lines",
        "net_sales",
        "tax_due",
        passed.alias("passed"),
    )


def product_scenarios(catalog: DataFrame) -> DataFrame:
    """Assign a checklist ``scenario`` to each catalog SKU, dropping SKUs that match none."""
    product_class = normalize_key("product_class")
    category = normalize_key("category")
    terms = F.transform("label_terms", lambda term: normalize_key(term))
    scenario = first_matching_label(
        {
            "supplement": F.array_contains(terms, "supplement facts"),
            "hot_coffee": (product_class == "coffee") & (category == "hot"),
            "flour_candy": (product_class == "candy")
            & F.exists(terms, lambda term: term.endswith("flour")),
            "plain_candy": product_class.isin("candy", "gum"),
            "water": (product_class == "water") & (category == "still"),
            "food": product_class.isin("snack", "bakery"),
            "hygiene": product_class == "hygiene",
        }
    )
    return catalog.select("sku", scenario.alias("scenario")).dropna()


def scenario_audit(
    audit_fact: DataFrame,
    catalog: DataFrame,
    quarter: str = SIGN_OFF_QUARTER,
    sentinels: Sequence[Sentinel] = SENTINELS,
) -> DataFrame:
    """Check that each product scenario was taxed at the expected rate in sentinel jurisdictions.

    Expectations are hardcoded to keep them independent of the policy tables under test.
    """
    code = F.col("jurisdiction_code")
    scenario = F.col("scenario")
    expected_rates = F.coalesce(
        *[
            F.when(code == sentinel.jurisdiction_code, _expected_rates_struct(sentinel))
            for sentinel in sentinels
        ]
    )
    expected_taxability = first_matching_label(
        {LOCAL_ONLY: scenario.isin("flour_candy", "food"), EXEMPT: scenario == "water"},
        otherwise=TAXABLE,
    )
    # Taxability of hygiene products varies by city, so only the state rate can be checked.
    rate_mismatch = F.when(
        scenario == "hygiene", F.col("eff_state_rate") != 0
    ).otherwise(F.col("eff_total_rate") != _expected_rate(expected_taxability))
    sales = audit_fact.filter(
        (filing_period("order_date") == quarter)
        & code.isin(*[sentinel.jurisdiction_code for sentinel in sentinels])
    )
    return (
        lookup_join(sales, product_scenarios(catalog), "sku", how="inner")
        .withColumn("expected", expected_rates)
        .groupBy(code, scenario)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(rate_mismatch).alias("failed_rows"),
        )
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def _evaluate_checks(
    df: DataFrame, **checks: Column | tuple[Column, Column]
) -> DataFrame:
    """Evaluate aggregate checks and return one row per check.

    A check is either a ``(measured, passed)`` pair or a violation count that passes at zero.
    """
    results = []
    for name, check in checks.items():
        measured, passed = check if isinstance(check, tuple) else (check, check == 0)
        results.append(
            F.struct(
                F.lit(name).alias("check_name"),
                measured.cast("double").alias("measured"),
                passed.alias("passed"),
            )
        )
    return df.agg(F.array(*results).alias("checks")).select(F.inline("checks"))


def _find_lookup_violations(books: Books) -> DataFrame:
    tables = books.tables
    reports = [
        lookup_quality.find_policy_issues(taxability_map(tables[layouts.POLICY])),
        lookup_quality.find_rate_issues(tables[layouts.RATES]),
        lookup_quality.find_placement_issues(
            tables[layouts.MACHINE_MAP], tables[layouts.JURISDICTIONS]
        ),
    ]
    return reduce(DataFrame.unionByName, [report.select("issue") for report in reports])


def run_acceptance_checks(
    books: Books,
    quarter: str = SIGN_OFF_QUARTER,
    sentinels: Sequence[Sentinel] = SENTINELS,
) -> DataFrame:
    """Run all sign-off checks and return the ``measured`` value and ``passed`` flag for each.

    Order lines are read once and aggregated to a grain fine enough for all checks that use them.
    """
    is_unclassified = F.col("product_class").isNull()
    rate_totals = materialize(
        aggregate_by_rate(
            books.filing_fact,
            "valid_from",
            "line_tax",
            is_covered().alias("is_covered"),
            is_unclassified.alias("lacks_class"),
            F.when(is_unclassified, clean_description("product_desc")).alias(
                "description"
            ),
        )
    )
    line_count = tally("line_count")
    covered_count = tally("line_count", where=F.col("is_covered"))
    unclassified_description = F.when(
        F.col("lacks_class"), F.coalesce("description", F.lit(""))
    )
    fact_checks = _evaluate_checks(
        rate_totals,
        fact_rows=(line_count, line_count > 0),
        line_coverage=(
            safe_divide(covered_count, line_count),
            (line_count > 0) & meets_coverage_threshold(covered_count, line_count),
        ),
        unmapped_class=tally("line_count", where=F.col("lacks_class")),
        unmapped_jurisdiction=tally(
            "line_count", where=F.col("jurisdiction_code").isNull()
        ),
        critical_descriptions=F.count_distinct(unclassified_description),
    )
    allocations = (
        allocate_line_tax(rate_totals, books.lookups.split_weights)
        .groupBy(*rate_totals.columns)
        .agg(F.sum("component_tax").alias("parts"))
    )
    passed_sentinel_count = F.count_if(
        F.col("passed") & (F.col("filing_period") == quarter)
    )
    results = [
        fact_checks,
        _evaluate_checks(
            _find_lookup_violations(books), lookup_violations=F.count("*")
        ),
        _evaluate_checks(
            sentinel_audit(rate_totals, books.lookups.rate_timeline, sentinels),
            sentinel_failures=len(sentinels) - passed_sentinel_count,
        ),
        _evaluate_checks(
            filing_parity(books.audit_fact, books.tables[layouts.FILED_RETURNS]),
            parity_failures=F.count_if(F.col("outcome") != "ok"),
        ),
        _evaluate_checks(
            allocations,
            split_mismatches=tally(
                "line_count", where=F.col("parts") != F.col("line_tax")
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, results)
