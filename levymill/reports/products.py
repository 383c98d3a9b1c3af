"""Product entity resolution: match SKUs by barcode, replacement chain and description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.aggregates import single_distinct_value
from levymill.functions.gtin import canonical_gtin
from levymill.functions.labels import first_matching_label
from levymill.functions.text import clean_description, is_blank
from levymill.operators.graphs import connected_components, resolve_pointer_chains
from levymill.operators.joins import lookup_join
from levymill.operators.near_text import fuzzy_join
from levymill.storage import materialize


def build_identity_clusters(
    catalog_entries: DataFrame, sku_taxability: DataFrame
) -> DataFrame:
    """Cluster SKUs connected by shared GTINs and flag clusters with mixed taxability.

    Each SKU is linked to the lowest SKU for its GTIN. This gives the same connected components as
    linking every pair, with only one edge per entry.
    """
    sku_gtins = catalog_entries.select(
        "sku", canonical_gtin("gtin").alias("gtin")
    ).dropna()
    shared_gtins = (
        sku_gtins.groupBy("gtin")
        .agg(F.min("sku").alias("first_sku"), F.max("sku").alias("last_sku"))
        .filter(F.col("first_sku") != F.col("last_sku"))
    )
    edges = lookup_join(sku_gtins, shared_gtins, "gtin", how="inner", spread_by=["sku"])
    roots = connected_components(edges.select("sku", "first_sku")).withColumnRenamed(
        "node", "sku"
    )
    members = materialize(
        lookup_join(sku_taxability, roots, "sku").select(
            "sku",
            F.coalesce("root", "sku").alias("cluster_sku"),
            F.col("assumed_taxability_final").alias("taxability"),
        )
    )
    clusters = members.groupBy("cluster_sku").agg(
        F.count("*").alias("cluster_size"),
        single_distinct_value("taxability").isNull().alias("is_mixed"),
    )
    return lookup_join(members, clusters, "cluster_sku", spread_by=["sku"]).select(
        "sku", "cluster_sku", "cluster_size", "taxability", "is_mixed"
    )


def resolve_successors(catalog: DataFrame) -> DataFrame:
    """Resolve each catalog SKU to the final SKU in its replacement chain."""
    skus = materialize(
        catalog.select(
            "sku", F.when(~is_blank("replaced_by"), F.col("replaced_by")).alias("next")
        )
    )
    resolved = resolve_pointer_chains(skus.dropna().toDF("node", "target")).toDF(
        "sku", "final_sku", "hops"
    )
    catalog_skus = skus.select(
        F.col("sku").alias("final_sku"), F.lit(True).alias("is_listed")
    )
    outcome = first_matching_label(
        {"loop": F.col("hops").isNull(), "replaced": F.col("is_listed")},
        otherwise="dangling",
    )
    replaced_skus = lookup_join(
        resolved, catalog_skus, "final_sku", spread_by=["sku"]
    ).select("sku", "final_sku", F.col("hops").cast("int"), outcome.alias("outcome"))
    current_skus = skus.filter(F.col("next").isNull()).select(
        "sku",
        F.col("sku").alias("final_sku"),
        F.lit(0).alias("hops"),
        F.lit("current").alias("outcome"),
    )
    return replaced_skus.unionByName(current_skus)


def suggest_skus(descriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the closest catalog SKU by edit distance for each distinct cleaned description.

    Ties resolve to the lowest SKU and are counted in ``tied_skus``. Descriptions with no match
    within two edits are kept with a null suggestion.
    """
    unmatched = materialize(
        descriptions.groupBy("description").agg(F.count("*").alias("line_count"))
    )
    catalog_descriptions = materialize(
        catalog.groupBy(clean_description("description").alias("target"))
        .agg(F.min("sku").alias("sku"), F.count("*").alias("skus"))
        .dropna()
    )
    candidates = fuzzy_join(
        unmatched.select(F.col("description").alias("text")),
        catalog_descriptions.select("target"),
    )
    best_matches = (
        lookup_join(
            candidates, catalog_descriptions, "target", how="inner", spread_by=["text"]
        )
        .groupBy(F.col("text").alias("description"), "edit_count")
        .agg(F.min("sku").alias("suggested_sku"), F.sum("skus").alias("tied_skus"))
        .groupBy("description")
        .agg(F.min(F.struct("edit_count", "suggested_sku", "tied_skus")).alias("best"))
    )
    return unmatched.join(best_matches, "description", "left").select(
        *unmatched.columns,
        "best.suggested_sku",
        "best.edit_count",
        F.zeroifnull("best.tied_skus").alias("tied_skus"),
    )
