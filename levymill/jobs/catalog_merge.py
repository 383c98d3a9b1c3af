"""Upsert the distributor's refresh into the stored product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.operators.catalog import apply_refresh, get_current_catalog, is_refresh
from levymill.sinks.results import write_table
from levymill.sinks.versioned import VersionedTable


def publish_master_catalog(entries: DataFrame, catalog: VersionedTable) -> DataFrame:
    """Build and publish the master catalog from the non-refresh entries."""
    master = get_current_catalog(entries.filter(~is_refresh()))
    return catalog.replace(master.withColumn("merge_action", F.lit("kept")))


def merge_refresh(entries: DataFrame, catalog: VersionedTable) -> DataFrame:
    """Upsert the refresh entries into the stored catalog, leaving it unchanged on failure."""
    return catalog.replace(apply_refresh(catalog.read(), entries.filter(is_refresh())))


def rebuild_catalog(entries: DataFrame, out: str) -> DataFrame:
    """Write the master catalog to ``catalog``, merge in the refresh and return the stored result.

    Entries without a SKU cannot be merged and are written to ``catalog_quarantine``.
    """
    catalog = VersionedTable(entries.sparkSession, f"{out}/catalog")
    write_table(entries.filter(F.col("sku").isNull()), out, "catalog_quarantine")
    publish_master_catalog(entries, catalog)
    return merge_refresh(entries, catalog)
