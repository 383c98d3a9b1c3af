"""Exact similarity join for sets that share only long posting lists, without comparing all pairs.

Each set's shingles are sorted by ascending frequency. The overlap of two sets is bounded by the
number of shingles either has from their first shared one onwards, so only a short prefix of each
set needs indexing (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
This prefix filter prunes texts that merely quote a common passage.

Each set is then compared with the centre of each of its posting lists, which connects a duplicate
cluster of any size with a linear number of pairs. After that, only cross-cluster pairs that satisfy
the bound matter. A list with many such pairs is first processed in random buckets, since every
match found makes more pairs redundant. No edge that would merge two clusters is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.storage import materialize


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold_pct: int
) -> Column:
    """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
    return overlap.cast("long") * (100 + threshold_pct) >= size_sum * threshold_pct


def _can_meet_threshold(threshold_pct: int, other_col: str = "other") -> Column:
    max_overlap = F.least("rest", f"{other_col}.rest")
    size_sum = F.col("size") + F.col(f"{other_col}.size")
    return meets_jaccard_threshold(max_overlap, size_sum, threshold_pct)


def _is_anchor(threshold_pct: int) -> Column:
    """Check whether a set has enough shingles remaining to match a set of the same size.

    This must hold for the smaller set of any matching pair.
    """
    return meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), threshold_pct)


def _upper_bound_set() -> Column:
    """Aggregate sets into a synthetic upper bound that can match anything one of them can."""
    return F.struct(F.min("size").alias("size"), F.max("rest").alias("rest")).alias(
        "best_case"
    )


def _ordered_pairs(df: DataFrame, other_col: str = "other") -> DataFrame:
    node_cols = ("node", f"{other_col}.node")
    return df.select(
        F.greatest(*node_cols).alias("one"), F.least(*node_cols).alias("other")
    )


def build_prefix_lists(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set under every prefix ``shingle`` whose posting list could contain a match.

    ``rest`` counts the set's shingles from that one onwards. The list's ``centre`` is the member
    with the largest fraction of its shingles remaining.
    """
    size = F.col("size")
    postings = sets.select("node", size, F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    prefixes = materialize(
        postings.join(shared_shingles, "shingle")
        .repartition("node")
        .groupBy("node", size)
        .agg(shingles_by_frequency.alias("shared"), F.count("*").alias("n_shared"))
        .select(
            "node", size, "n_shared", F.posexplode("shared").alias("place", "shingle")
        )
        .withColumn("rest", F.col("n_shared") - F.col("place"))
        .filter(F.col("rest") * 100 >= size * threshold_pct)
    )
    centrality = F.struct(
        F.col("rest") / size, F.col("n_shared") / size, "node", "size", "rest"
    )
    anchors = prefixes.filter(_is_anchor(threshold_pct))
    list_stats = anchors.groupBy("shingle").agg(
        F.max(centrality).alias("centre"), _upper_bound_set()
    )
    candidates = prefixes.join(materialize(list_stats), "shingle").filter(
        _can_meet_threshold(threshold_pct, "best_case")
    )
    return materialize(candidates.select("shingle", "node", "size", "rest", "centre"))


def pairs_with_centre(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs of each set and the centre of each of its posting lists."""
    not_centre = F.col("node") != F.col("centre.node")
    return _ordered_pairs(
        postings.filter(not_centre & _can_meet_threshold(threshold_pct, "centre")),
        "centre",
    )


def with_roots(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each posting list member's current cluster."""
    return postings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def find_unresolved_lists(members: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple clusters.

    ``outsiders`` counts the members that are not in the list's largest cluster.
    """
    cluster_sizes = members.groupBy("shingle", "root").count()
    n_outside_largest = (F.sum("count") - F.max("count")).alias("outsiders")
    return materialize(
        cluster_sizes.groupBy("shingle")
        .agg(n_outside_largest)
        .filter(F.col("outsiders") > 0)
    )


def pairs_across_groups(
    members: DataFrame,
    unresolved_lists: DataFrame,
    threshold_pct: int,
    bucket_size: int,
    seed: int,
) -> DataFrame:
    """Return cross-cluster candidate pairs within random buckets of each posting list.

    Each bucket holds about ``bucket_size`` members from outside the list's largest cluster. If no
    list has more than that, the result is exhaustive. A set is paired with another cluster's
    members only if it can match their upper bound, and never with members of its own cluster.
    """
    uniform = F.pmod(F.xxhash64("node", F.lit(seed)), 2**32) / 2**32
    bucket = F.floor(uniform * F.ceil(F.col("outsiders") / bucket_size))
    join_keys = ["shingle", "part"]
    bucketed = materialize(
        members.drop("centre")
        .join(unresolved_lists, "shingle")
        .withColumn("part", bucket)
    )
    anchors = bucketed.filter(_is_anchor(threshold_pct)).withColumnRenamed(
        "root", "other_root"
    )
    probes = bucketed.join(
        anchors.groupBy(*join_keys, "other_root").agg(_upper_bound_set()), join_keys
    ).filter(
        (F.col("root") != F.col("other_root"))
        & _can_meet_threshold(threshold_pct, "best_case")
    )
    targets = anchors.select(
        *join_keys, "other_root", F.struct("node", "size", "rest").alias("other")
    )
    candidates = probes.join(targets, [*join_keys, "other_root"])
    return _ordered_pairs(
        candidates.filter(_can_meet_threshold(threshold_pct))
    ).distinct()
