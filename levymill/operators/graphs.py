"""Pointer chain resolution and connected components in a logarithmic number of joins.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from levymill.operators.joins import lookup_join
from levymill.storage import materialize, release


def _materialize_and_count(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and count the rows matching each condition in the same pass."""
    observation = Observation()
    counts = [
        F.count_if(condition).alias(str(i)) for i, condition in enumerate(conditions)
    ]
    materialized = materialize(df.observe(observation, *counts))
    return materialized, [observation.get[str(i)] for i in range(len(conditions))]


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal ``target`` using pointer jumping.

    Each node must have at most one pointer. Returns ``node``, its terminal ``target`` and the
    number of ``hops``; the last two are null if the path reaches a cycle. Each iteration doubles
    the distance covered. A finite path has a suffix of every shorter length, so once an iteration
    resolves no paths, all remaining paths must reach a cycle.
    """
    successors = pointers.select(
        F.col("node").alias("target"), F.lit(False).alias("ended")
    )
    ended, resolved_paths = F.col("ended"), []
    paths = lookup_join(pointers, successors, "target", spread_by=["node"]).select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        ended.isNull().alias("ended"),
    )
    while True:
        paths, (resolved_count, unresolved_count) = _materialize_and_count(
            paths, ended, ~ended
        )
        all_paths = reduce(DataFrame.unionByName, resolved_paths, paths)
        if not (resolved_count and unresolved_count):
            return all_paths.select(
                "node",
                *[F.when(ended, F.col(name)).alias(name) for name in ("target", "hops")]
            )
        resolved_paths.append(paths.filter(ended))
        successors = all_paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("rest"),
        )
        paths = lookup_join(
            paths.filter(~ended), successors, "target", spread_by=["node"]
        ).select(
            "node",
            "rest.target",
            (F.col("hops") + F.col("rest.hops")).alias("hops"),
            "rest.ended",
        )


def _with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour smaller than each edge's ``endpoint``, or null."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, endpoint, spread_by=["high", "low"])


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` holds undirected edges in two columns. Root nodes get no output row of their own.
    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and minimum neighbours are found
    by aggregation, so the adjacency list of a high-degree node is never collected.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(oriented_edges.filter(high != low).distinct())
    while True:
        large_star = _with_lowest_neighbour(edges, "low").select(
            high,
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        small_star = _with_lowest_neighbour(large_star, "high").select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (F.col("moved") | (low != lowest)).alias("moved"),
        )
        previous_edges = edges
        edges, (changed_count,) = _materialize_and_count(
            small_star.groupBy(high, low).agg(F.bool_or("moved").alias("moved")),
            F.col("moved"),
        )
        release(previous_edges)
        if not changed_count:
            return edges.select(high.alias("node"), low.alias("root"))
