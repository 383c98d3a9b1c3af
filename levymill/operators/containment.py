"""Exact set containment join with an overlap threshold, avoiding an all-pairs comparison.

Only members that occur in multiple sets are considered. They are packed into bitmaps, so pairs are
compared with a few bitwise operations instead of member by member, even with many near-duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levymill.functions.aggregates import fingerprint
from levymill.operators.joins import lookup_join
from levymill.storage import materialize

# Each bitmap word holds up to 64 members with similar frequency and the same weight.
_WORD_COLUMNS = ["commonness", "weight", "word_no"]
# Number of bands used to break ties between words in the same frequency bucket.
_BANDS = 64


def _index_shared_members(members: DataFrame) -> DataFrame:
    """Assign IDs to members that occur in multiple sets, clustering the IDs by set.

    Members that occur in exactly the same sets are collapsed into one representative with their
    total ``weight``. The result is materialized because all downstream steps need the same IDs.
    """
    return materialize(
        members.groupBy("member", "weight")
        .agg(
            F.floor(F.log2(F.count("*"))).alias("commonness"),
            F.min("set_id").alias("first_holder"),
            fingerprint("set_id").alias("held_by"),
        )
        .filter(F.col("commonness") > 0)
        .groupBy("commonness", "first_holder", "held_by")
        .agg(F.min("member").alias("member"), F.sum("weight").alias("weight"))
        .orderBy("commonness", "first_holder", "weight", "member")
        .select(
            "member",
            "commonness",
            "weight",
            F.monotonically_increasing_id().alias("number"),
        )
    )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Encode each set's shared members as a sparse bitmap, one ``bits`` row per nonzero word."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int")
    )
    indexed = _index_shared_members(members).withColumn(
        "word_no", F.shiftright("number", 6)
    )
    return (
        lookup_join(
            members.drop("weight"), indexed, "member", how="inner", spread_by=["set_id"]
        )
        .groupBy("set_id", *_WORD_COLUMNS)
        .agg(F.bit_or(mask).alias("bits"))
    )


def _member_count(bits: Column) -> Column:
    return F.sum(F.bit_count(bits) * F.col("weight"))


def _select_prefix_words(bitmaps: DataFrame) -> DataFrame:
    """Select enough of each set's rarest bitmap words that any match must overlap at least one.

    This is prefix filtering. Frequent members, which would approach a cross join, are probed only
    by sets with few other members. The prefix cutoff is computed from a per-set histogram to avoid
    sorting all the words of a large set in a single task.
    """
    band_keys = ["set_id", "commonness", "band"]
    banded = bitmaps.withColumn("band", F.col("word_no") % _BANDS)
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("commonness"), F.desc("band")
    )
    prefix_bands = (
        banded.groupBy(*band_keys, "needed")
        .agg(F.sum(_member_count(F.col("bits"))).over(suffix_window).alias("left"))
        .filter(F.col("left") >= F.col("needed"))
    )
    return banded.join(prefix_bands, band_keys, "left_semi")


def find_contained_sets(
    members: DataFrame,
    set_sizes: DataFrame,
    min_percent: int,
    candidate_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find pairs where another set, ``holder_id``, has at least ``min_percent`` of a set's members.

    ``members`` must contain distinct ``set_id`` and ``member`` pairs; ``set_sizes`` maps each
    ``set_id`` to its ``size``. Returns ``set_id``, ``holder_id`` and the ``shared`` member count.
    ``candidate_filter`` optionally prunes candidate pairs before comparison. Each member counts
    by its optional ``weight`` (default 1), which must be the same in every set.
    """
    if "weight" not in members.columns:
        members = members.withColumn("weight", F.lit(1))
    min_overlap = F.ceil(F.col("size").cast("decimal(20,0)") * min_percent / 100).cast(
        "long"
    )
    thresholds = set_sizes.select("set_id", min_overlap.alias("needed"))
    bitmaps = materialize(_build_bitmaps(members).join(thresholds, "set_id"))
    index = bitmaps.drop("needed").withColumnsRenamed(
        {"set_id": "holder_id", "bits": "held_bits"}
    )
    intersection = F.col("bits").bitwiseAND(F.col("held_bits"))

    candidates = (
        lookup_join(
            _select_prefix_words(bitmaps),
            index,
            _WORD_COLUMNS,
            how="inner",
            spread_by=["set_id"],
        )
        .filter((intersection != 0) & (F.col("set_id") != F.col("holder_id")))
        .select("set_id", "holder_id")
        .distinct()
    )
    if candidate_filter:
        candidates = candidate_filter(candidates).select("set_id", "holder_id")
    probes = lookup_join(
        candidates, bitmaps, "set_id", how="inner", spread_by=["holder_id"]
    )
    return (
        lookup_join(
            probes,
            index,
            ["holder_id", *_WORD_COLUMNS],
            how="inner",
            spread_by=["set_id"],
        )
        .groupBy("set_id", "holder_id", "needed")
        .agg(_member_count(intersection).alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
        .drop("needed")
    )
