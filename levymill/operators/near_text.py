"""Exact similarity join for strings within edit distance 2, without a cross join.

Each target is split into equal pieces. Two edits affect at most two pieces, so once those two are
removed, the rest appears unchanged in the matching text. Both sides hash the remaining pieces into
buckets (blocking keys) and are equi-joined on them, so edit distance is computed only within a
bucket. Each text has a fixed number of buckets regardless of its length, and is referenced in them
by a numeric ID.

Texts generated from the same template skew the bucket that excludes the part where they differ.
Instead of being joined, such a bucket is split by recursing on the removed parts.
"""

from collections.abc import Iterator
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.operators.joins import lookup_join, union_by_name
from levymill.storage import materialize, estimate_source_bytes

MAX_EDITS = 2
# More pieces make buckets more selective, but the number of buckets grows quadratically.
DEFAULT_PIECES = 8
# Above this many targets, splitting a bucket is cheaper than comparing all of its pairs.
DEFAULT_MAX_BUCKET_SIZE = 200
# Key generation explodes each row into a few hundred, so tasks get far less input than usual.
_BYTES_PER_TASK = 1024 * 1024
# Removed parts up to this many characters are kept with their bucket to prune pairs early.
_SHORT_PART = 16


def _generate_piece_pairs(num_pieces: int, length_deltas: tuple[int, ...]) -> Column:
    """Return a generator column of the piece pairs to remove and each piece's change in length.

    Two edits in one piece are covered by removing it together with an adjacent piece. For adjacent
    pieces only the combined length change matters, so all of it is assigned to the second piece.
    """
    piece_pairs = {
        (first, second, 0, a + b) if second == first + 1 else (first, second, a, b)
        for first, second in combinations(range(num_pieces), 2)
        for a, b in product(length_deltas, repeat=2)
    }
    pairs_array = F.expr(f"array({', '.join(map(str, sorted(piece_pairs)))})")
    return F.inline(pairs_array).alias(
        "first", "second", "first_growth", "second_growth"
    )


def _bucket_and_remainder(num_pieces: int) -> tuple[Column, Column]:
    """Return the bucket hash and the next ``core`` (still unmatched text) for one piece pair."""
    core_col = "core"
    first = F.col("first")
    second = F.col("second")
    shift = F.col("first_growth")
    length_delta = shift + F.col("second_growth")
    target_length = F.col("length") - length_delta

    def get_offset(piece_index: Column) -> Column:
        return F.floor(piece_index.cast("long") * target_length / num_pieces).cast(
            "int"
        )

    start, first_end, second_start, end = map(
        get_offset, (first, first + 1, second, second + 1)
    )
    gap_length = second_start - first_end
    bucket = F.xxhash64(
        "bucket",
        target_length,
        first,
        second,
        F.left(core_col, start),
        F.substr(core_col, first_end + shift + 1, gap_length),
        F.right(core_col, target_length - end),
    )
    span = F.substr(core_col, start + 1, end - start + length_delta)
    return bucket, F.overlay(span, F.lit(""), first_end - start + shift + 1, gap_length)


def _assign_core_ids(cores: DataFrame) -> DataFrame:
    """Add ``length`` and a ``core_no`` ID, and materialize so that all steps see the same IDs."""
    new_columns = {
        "core_no": F.monotonically_increasing_id(),
        "length": F.length("core"),
    }
    return materialize(cores.withColumns(new_columns))


def _keys(
    cores: DataFrame, num_pieces: int, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Return one narrow blocking-key row per core and piece pair.

    Each row has the ``owner``, the ``bucket`` and, if it is short enough, the removed ``part``.
    """
    bucket, removed_part = _bucket_and_remainder(num_pieces)
    parallelism = cores.sparkSession.sparkContext.defaultParallelism
    return (
        cores.repartition(
            max(parallelism, estimate_source_bytes(cores) // _BYTES_PER_TASK), "core_no"
        )
        .select("*", _generate_piece_pairs(num_pieces, length_deltas))
        .withColumns({"bucket": bucket, "part": removed_part})
        .withColumn("part", F.when(F.length("part") <= _SHORT_PART, F.col("part")))
        .drop("core", "length")
    )


def _generate_candidate_pairs(
    texts: DataFrame, targets: DataFrame, num_pieces: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the IDs of texts and targets that share a bucket, one DataFrame per recursion level."""
    text_keys = _keys(texts, num_pieces, (-1, 0, 1))
    target_keys = _keys(targets, num_pieces, (0,))
    skewed_buckets = materialize(
        target_keys.filter(F.isnull("part") | (F.length("part") > MAX_EDITS))
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_size)
    )

    def join_skewed_buckets(keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(keys, skewed_buckets, "bucket", how=how, spread_by=["owner"])

    def get_next_cores(keys: DataFrame, cores: DataFrame) -> DataFrame:
        bucket, removed_part = _bucket_and_remainder(num_pieces)
        skewed_keys = (
            join_skewed_buckets(keys, "left_semi").drop("owner", "bucket").hint("merge")
        )
        return _assign_core_ids(
            skewed_keys.join(cores, "core_no").select(
                "owner", bucket.alias("bucket"), removed_part.alias("core")
            )
        )

    unskewed_targets = join_skewed_buckets(target_keys, "left_anti").select(
        "bucket", F.col("owner").alias("target_no"), F.col("part").alias("target_part")
    )
    # Spark's size estimate misses the row explosion, so it would broadcast these without a hint.
    candidates = text_keys.join(unskewed_targets.hint("merge"), "bucket")
    exceeds_max_edits = F.levenshtein("part", "target_part", MAX_EDITS).eqNullSafe(-1)
    yield candidates.filter(~exceeds_max_edits).select(
        F.col("owner").alias("text_no"), "target_no"
    )
    if not skewed_buckets.isEmpty():
        yield from _generate_candidate_pairs(
            get_next_cores(text_keys, texts),
            get_next_cores(target_keys, targets),
            num_pieces,
            max_bucket_size,
        )


def fuzzy_join(
    texts: DataFrame,
    targets: DataFrame,
    num_pieces: int = DEFAULT_PIECES,
    max_bucket_size: int = DEFAULT_MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every ``text`` and ``target`` pair within edit distance 2, with its ``edit_count``.

    Both inputs should be deduplicated. An edit inserts, deletes or replaces one code point.
    ``num_pieces`` (at least 3) and ``max_bucket_size`` affect only performance, never the result.
    """
    indexed_inputs = {
        name: _assign_core_ids(
            df.select(F.lit(0).alias("bucket"), F.col(name).alias("core"))
        )
        for name, df in {"text": texts, "target": targets}.items()
    }
    initial_cores = [
        df.withColumn("owner", F.col("core_no")) for df in indexed_inputs.values()
    ]
    pairs = union_by_name(
        *_generate_candidate_pairs(*initial_cores, num_pieces, max_bucket_size)
    ).distinct()
    # Look up and compare the full strings only once per pair.
    for name, df in indexed_inputs.items():
        text_lookup = df.select(
            F.col("core_no").alias(f"{name}_no"), F.col("core").alias(name)
        )
        pairs = lookup_join(
            pairs, text_lookup, f"{name}_no", spread_by=["text_no", "target_no"]
        )
    distance = F.levenshtein("text", "target", MAX_EDITS).alias("edit_count")
    return materialize(pairs.select("text", "target", distance)).filter(
        F.col("edit_count") >= 0
    )
