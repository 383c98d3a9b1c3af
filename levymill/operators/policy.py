"""Finance's taxability policy: the class sheet, product rules and per-SKU overrides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levymill.errors import InputError
from levymill.functions.labels import first_matching_label
from levymill.functions.periods import OPEN_END, OPEN_START, to_epoch_day
from levymill.functions.taxability import TAXABLE, class_category, parse_taxability
from levymill.functions.text import normalize_key, is_blank, title_case, trim
from levymill.layouts import POLICY
from levymill.operators.columns import conform_to_layout, normalize_header
from levymill.operators.joins import lookup_join

POLICY_WORKBOOK = "Tax_Class.xlsx"
POLICY_TAB = "Tax_Class"

# A sheet's key is either one combined column or separate class and category columns.
COMBINED_KEY_HEADER = "Class/Category"
KEY_HEADERS = (COMBINED_KEY_HEADER, "Class", "Category")

BY_OVERRIDE = "OVERRIDE"
BY_RULE = "RULE"
BY_CLASS = "CLASS"
BY_DEFAULT = "DEFAULT"

_ANY_CLASS = ""


def conform_policy(sheet: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Conform a policy sheet to its layout. Raise ``InputError`` if it has no key column."""
    headers = {normalize_header(column) for column in sheet.columns}
    if headers.isdisjoint(
        normalize_header(header) for header in ("product_class", *KEY_HEADERS)
    ):
        raise InputError(f"{POLICY.name} has no class or category column")
    policy = conform_to_layout(sheet, POLICY, extra_columns)
    if normalize_header(COMBINED_KEY_HEADER) in headers:
        return policy.withColumn("category", F.lit(None).cast("string"))
    return policy


def with_class_category(df: DataFrame) -> DataFrame:
    """Add the policy key ``class_category`` from ``product_class`` and ``category``."""
    return df.withColumn("class_category", class_category("product_class", "category"))


def with_lineage(df: DataFrame, source_file: str, source_sheet: str) -> DataFrame:
    """Add the ``source_file`` and ``source_sheet`` lineage columns."""
    return df.withColumns(
        {"source_file": F.lit(source_file), "source_sheet": F.lit(source_sheet)}
    )


def clean_policy_rows(policy: DataFrame) -> DataFrame:
    """Select and clean the seven taxability map columns from policy rows with key and lineage."""
    return policy.select(
        "class_category",
        title_case(trim("assumed_taxability")).alias("assumed_taxability"),
        *[
            trim(name).alias(name)
            for name in ("rule_code", "class_notes", "tax_class_version")
        ],
        "source_file",
        "source_sheet",
    )


def taxability_map(
    sheet: DataFrame, source_file: str = POLICY_WORKBOOK, source_sheet: str = POLICY_TAB
) -> DataFrame:
    """Clean and deduplicate a policy sheet. Differing rows for the same class are all kept."""
    policy = with_class_category(conform_policy(sheet))
    return clean_policy_rows(with_lineage(policy, source_file, source_sheet)).distinct()


def sort_by_class(policy_map: DataFrame) -> DataFrame:
    """Sort a taxability map by class, ascending, with the other columns as tiebreakers."""
    return policy_map.orderBy(*policy_map.columns)


def policy_revisions(policy: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Number each class's revisions chronologically, flagging changes and the current revision."""
    revision_window = Window.partitionBy(*group_columns, "class_category").orderBy(
        "last_updated", "sheet_row"
    )
    previous = F.lag("taxability").over(revision_window)
    return (
        with_class_category(policy)
        .filter(F.col("class_category").isNotNull())
        .withColumn("taxability", parse_taxability("assumed_taxability"))
        .select(
            *group_columns,
            "sheet_row",
            "class_category",
            F.row_number().over(revision_window).alias("revision_no"),
            "last_updated",
            "taxability",
            previous.alias("previous_taxability"),
            F.coalesce(previous != F.col("taxability"), F.lit(False)).alias(
                "is_change"
            ),
            F.lead("taxability").over(revision_window).isNull().alias("is_current"),
            trim("rule_code").alias("rule_code"),
            "policy_source",
        )
    )


def get_current_policy(
    revisions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per class with its current ``class_taxability`` and ``class_rule_code``."""
    return revisions.filter("is_current").select(
        *group_columns,
        "class_category",
        F.col("taxability").alias("class_taxability"),
        F.col("rule_code").alias("class_rule_code"),
    )


def build_policy_intervals(revisions: DataFrame) -> DataFrame:
    """Build non-overlapping epoch-day intervals per class, with historical and current taxability.

    A revision is effective from its date until the next revision. The first revision also covers
    all earlier dates.
    """
    revision_window = Window.partitionBy("class_category").orderBy("revision_no")
    unbounded_window = revision_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = to_epoch_day(
        F.when(F.col("revision_no") > 1, F.col("last_updated")), OPEN_START
    )
    intervals = revisions.withColumn("span_from", start).select(
        "class_category",
        "span_from",
        (F.lead("span_from", default=OPEN_END + 1).over(revision_window) - 1).alias(
            "span_to"
        ),
        F.col("taxability").alias("taxability_then"),
        F.last("taxability").over(unbounded_window).alias("taxability_now"),
    )
    return intervals.filter(F.col("span_from") <= F.col("span_to"))


def with_winning_rule(
    catalog: DataFrame, rules: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per SKU with its winning ``rule``, ``matching_rules`` and ``extra_columns``.

    A rule matches on the product class and on a substring of a label term; a blank condition is a
    wildcard. The lowest priority value wins, with ties broken by the lowest row number. Each SKU is
    looked up under both its own class and the wildcard class, which makes this an equi-join.
    """
    conditions = rules.filter(~is_blank("taxability")).select(
        F.coalesce(normalize_key("product_class"), F.lit(_ANY_CLASS)).alias(
            "rule_class"
        ),
        normalize_key("label_word").alias("rule_word"),
        F.struct(
            F.col("rule_priority").isNull().alias("unranked"),
            "rule_priority",
            "rule_row",
            trim("rule_code").alias("rule_code"),
            parse_taxability("taxability").alias("taxability"),
        ).alias("rule"),
    )
    classes = F.array(F.lit(_ANY_CLASS), normalize_key("product_class"))
    candidates = lookup_join(
        catalog.withColumn("rule_class", F.explode(classes)),
        conditions,
        "rule_class",
        spread_by=["sku"],
    )
    word = F.col("rule_word")
    matches_word = word.isNull() | F.exists(
        "label_terms", lambda term: F.lower(term).contains(word)
    )
    return (
        candidates.withColumn("rule", F.when(matches_word, F.col("rule")))
        .groupBy("sku", *extra_columns)
        .agg(F.min("rule").alias("rule"), F.count("rule").alias("matching_rules"))
    )


def sku_taxability(
    catalog: DataFrame,
    rules: DataFrame,
    class_policy: DataFrame,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each SKU's final taxability and the source that determined it.

    The order of precedence is SKU override, product rules, then class policy. A SKU that matches
    none of them defaults to taxable. The catalog and policy may contain multiple versions,
    identified by ``group_columns``.
    """
    return resolve_taxability(
        resolve_sku_rules(catalog, rules, group_columns), class_policy, group_columns
    )


def resolve_sku_rules(
    catalog: DataFrame, rules: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each SKU's class, override and winning product rule, independent of class policy."""
    extra_columns = [
        *group_columns,
        "class_category",
        "override_taxability",
        "override_by",
    ]
    return with_winning_rule(with_class_category(catalog), rules, *extra_columns)


def resolve_taxability(
    sku_rules: DataFrame, class_policy: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply a class policy to ``resolve_sku_rules`` output to produce ``sku_taxability`` rows."""
    has_override = ~is_blank("override_taxability")
    decision_path = first_matching_label(
        {
            BY_OVERRIDE: has_override,
            BY_RULE: F.col("rule").isNotNull(),
            BY_CLASS: F.col("class_taxability").isNotNull(),
        },
        otherwise=BY_DEFAULT,
    )
    taxability = F.coalesce(
        F.when(has_override, parse_taxability("override_taxability")),
        "rule.taxability",
        "class_taxability",
        F.lit(TAXABLE),
    )
    rule_code = F.when(decision_path == BY_RULE, F.col("rule.rule_code")).when(
        decision_path == BY_CLASS, F.col("class_rule_code")
    )
    return lookup_join(
        sku_rules, class_policy, [*group_columns, "class_category"], spread_by=["sku"]
    ).select(
        *group_columns,
        "sku",
        "class_category",
        taxability.alias("assumed_taxability_final"),
        rule_code.alias("rule_code"),
        F.when(has_override, F.col("override_by")).alias("taxability_override_source"),
        decision_path.alias("taxability_decision_path"),
    )
