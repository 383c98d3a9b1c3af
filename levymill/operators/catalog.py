"""Build the product catalog by merging the distributor's refresh into the master list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import last_non_null
from levymill.functions.gtin import canonical_gtin
from levymill.functions.labels import first_matching_label
from levymill.operators.joins import lookup_join
from levymill.operators.policy import with_class_category

NO_CLASS = "NO_CLASS"
NO_POLICY = "NO_POLICY"
EXCEPTION_PENDING = "EXCEPTION_PENDING"

_ATTRIBUTES = (
    "gtin",
    "description",
    "product_class",
    "category",
    "label_terms",
    "unit_cost",
    "replaced_by",
)
_OVERRIDE_FIELDS = {"override_taxability": "taxability", "override_by": "decided_by"}


def is_refresh() -> Column:
    """Return whether a catalog entry comes from the distributor's refresh."""
    return F.col("edition").eqNullSafe("refresh")


def _get_latest_values(entries: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    order = F.struct(is_refresh().alias("is_refresh"), "listed_on", "entry_id")
    return (
        entries.filter(F.col("sku").isNotNull())
        .groupBy(*group_by, "sku")
        .agg(
            *[
                last_non_null(name, order).alias(name)
                for name in (*_ATTRIBUTES, "tax_override")
            ]
        )
    )


def get_current_catalog(entries: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest non-null value of each attribute per SKU and ``group_by`` columns.

    Refresh entries take precedence over all others. Ties are broken by listing date, then entry ID.
    """
    overrides = [
        F.col("tax_override")[field].alias(name)
        for name, field in _OVERRIDE_FIELDS.items()
    ]
    return _get_latest_values(entries, group_by).select(
        *group_by, "sku", *_ATTRIBUTES, *overrides
    )


def apply_refresh(catalog: DataFrame, refresh_entries: DataFrame) -> DataFrame:
    """Upsert refresh entries into a stored catalog, marking SKUs ``inserted`` or ``updated``.

    Unchanged SKUs keep their ``merge_action``, so applying a refresh is idempotent.
    """
    new_override = F.col("new.tax_override")
    merged = {
        name: F.coalesce(f"new.{name}", f"old.{name}") for name in _ATTRIBUTES
    } | {
        name: F.when(new_override.isNull(), F.col(f"old.{name}")).otherwise(
            new_override[field]
        )
        for name, field in _OVERRIDE_FIELDS.items()
    }
    merged_cols = [value.alias(name) for name, value in merged.items()]
    action = first_matching_label(
        {
            "inserted": F.col("old.merge_action").isNull(),
            "updated": F.struct(*merged_cols)
            != F.struct(*[f"old.{name}" for name in merged]),
        }
    )
    return (
        catalog.alias("old")
        .join(_get_latest_values(refresh_entries).alias("new"), "sku", "full")
        .select(
            "sku",
            *merged_cols,
            F.coalesce(action, "old.merge_action").alias("merge_action"),
        )
    )


def get_sku_gtins(catalog: DataFrame) -> DataFrame:
    """Return each SKU's canonical ``gtin``, dropping SKUs whose GTIN is missing or malformed."""
    return catalog.select("sku", canonical_gtin("gtin").alias("gtin")).dropna()


def with_catalog_class(
    lines: DataFrame, catalog: DataFrame, class_policy: DataFrame
) -> DataFrame:
    """Enrich each line with its SKU's GTIN, class and class policy, plus a ``mapping_status``."""
    products = lookup_join(
        with_class_category(catalog), class_policy, "class_category", spread_by=["sku"]
    ).select(
        "sku",
        canonical_gtin("gtin").alias("gtin"),
        "class_category",
        F.col("class_taxability").alias("taxability"),
        F.col("class_rule_code").alias("rule_code"),
    )
    status = first_matching_label(
        {
            NO_CLASS: F.col("class_category").isNull(),
            NO_POLICY: F.col("taxability").isNull(),
            EXCEPTION_PENDING: F.col("gtin").isNull(),
        },
        otherwise="OK",
    )
    return lookup_join(lines, products, "sku").withColumn("mapping_status", status)
