"""Queries that clean and apply finance's taxability policy and measure the impact of changes."""

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.jobs.publish import publish_taxability_map
from levymill.operators import policy
from levymill.plans.books import Books
from levymill.reports import lookup_quality, what_if
from levymill.storage import create_scratch_folder


def taxability_map(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean the policy sheet and write it as the seven-column taxability map, sorted by class."""
    return publish_taxability_map(
        Books.open(spark, data_dir), out or create_scratch_folder(spark, "map")
    )


def taxability_map_dq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes with duplicate, conflicting or unrecognized values in the taxability map."""
    sheet = Books.open(spark, data_dir).tables[layouts.POLICY]
    return lookup_quality.find_policy_issues(policy.taxability_map(sheet))


def policy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's policy revisions in order, flagging changes and the current row."""
    return Books.open(spark, data_dir).lookups.policy_revisions


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority matching rule, such as "candy with flour", per catalog SKU."""
    books = Books.open(spark, data_dir)
    sku_rules = policy.with_winning_rule(
        books.lookups.catalog, books.tables[layouts.PRODUCT_RULES]
    )
    return sku_rules.select(
        "sku", "rule.rule_row", "rule.rule_code", "rule.taxability", "matching_rules"
    )


def taxability_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's final taxability and its source: ruling, product rule or class policy."""
    return Books.open(spark, data_dir).lookups.sku_taxability


def local_exemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the tax waived by jurisdiction-specific exemptions per product class."""
    return what_if.waived_tax(Books.open(spark, data_dir).audit_fact)


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tax under the class policy as of each sale date with tax under the current policy."""
    books = Books.open(spark, data_dir)
    return what_if.policy_change_effect(books.paid_lines, books.lookups)
