"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Identical texts are deduplicated into one node, which keeps its k smallest shingle hashes.
2. Each sketch value has a posting list. Nodes with too few shared values cannot match and are
   pruned; the posting lists generate candidate pairs from the rest.
3. A pair's Jaccard similarity is estimated from its union sketch, and pairs that may reach the
   threshold are verified on their full shingle sets.
4. The connected components of the verified edges are the groups.

Only short posting lists are expanded into all pairs. Large duplicate groups and common passages
produce long lists, which are never collected or fully expanded; ``crowded_lists`` finds the edges
among their members exactly. The estimate misses a true edge with probability below
``MISS_PROBABILITY`` and never introduces a false positive.
"""

from dataclasses import dataclass
from itertools import accumulate, count
from math import comb, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.llm import crowded_lists
from levymill.llm.documents import (
    digest,
    document_key,
    select_id_and_text,
    limit_arrow_batch_size,
    unique_column_name,
    sanitize_text,
)
from levymill.llm.shingles import shingle_hashes
from levymill.operators.graphs import connected_components
from levymill.operators.joins import lookup_join
from levymill.storage import materialize

MISS_PROBABILITY = 1e-9


@dataclass(frozen=True)
class NearDuplicateRule:
    """Criteria for matching two texts. The last three settings affect performance, not results."""

    shingle_words: int = 5
    similarity_percent: int = 75
    sketch_size: int = 64
    short_list: int = 8
    outsiders_per_part: int = 64

    def least_shared(self, size: Column) -> Column:
        """Return the minimum shared sketch values for a match, given a set's or union's size.

        The number of shared values in a full union sketch is hypergeometric, and is bounded here
        by the binomial distribution.
        """
        k = self.sketch_size
        p = self.similarity_percent / 100
        cdf = accumulate(comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1))
        cutoff = sum(probability <= MISS_PROBABILITY for probability in cdf)
        if not cutoff:
            raise ValueError(
                f"a sketch of {k} values would miss links at this similarity"
            )
        return F.least(F.lit(cutoff), F.ceil(size * self.similarity_percent / 100))


DEFAULT_RULE = NearDuplicateRule()


def _text_key() -> Column:
    """Return the exact deduplication key: a text digest, or the document key if it has no words."""
    text = sanitize_text()
    has_word = text.rlike(r"[^\x20\x09-\x0D]")
    return F.when(has_word, digest(F.concat(F.lit(" "), text))).otherwise(
        document_key()
    )


def _build_sketches(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Build one ``node`` per distinct text with its ``first`` document, set ``size`` and ``sketch``."""
    document = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", document_key().alias("key")
    )
    sketch = shingle_hashes(F.col("text"), rule.shingle_words, rule.sketch_size)
    return materialize(
        limit_arrow_batch_size(select_id_and_text(docs))
        .select(
            _text_key().alias("text_key"),
            document.alias("first"),
            sketch.alias("sketch"),
        )
        .groupBy("text_key")
        .agg(
            F.min("first").alias("first"),
            F.first("sketch.size").alias("size"),
            F.first("sketch.hashes").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_nodes(
    docs: DataFrame, nodes: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the nodes that share enough sketch values to match, with their full shingle sets."""
    postings = nodes.select("node", "size", F.explode("sketch").alias("value"))
    shared_values = materialize(
        postings.groupBy("value").count().filter(F.col("count") > 1)
    )
    is_short = F.col("count") <= rule.short_list
    min_shared = rule.least_shared(F.col("size"))
    overlapping_nodes = (
        postings.join(shared_values, "value")
        .groupBy("node", "size")
        .agg(
            F.count("*").alias("n_shared"),
            F.collect_list(F.when(is_short, F.col("value"))).alias("short_lists"),
            (F.count_if(~is_short) >= min_shared).alias("crowded"),
        )
        .filter(F.col("n_shared") >= min_shared)
        .select("node", "short_lists", "crowded")
    )
    candidates = materialize(
        nodes.drop("text_key")
        .join(overlapping_nodes, "node")
        .withColumn("doc_key", F.col("first.key"))
    )
    texts = docs.select(document_key().alias("doc_key"), sanitize_text().alias("text"))
    return materialize(
        lookup_join(
            texts,
            candidates.select("doc_key"),
            "doc_key",
            how="left_semi",
            spread_by=[],
        )
        .dropDuplicates(["doc_key"])
        .join(candidates, "doc_key")
        .withColumn(
            "shingles", shingle_hashes(F.col("text"), rule.shingle_words)["hashes"]
        )
        .drop("text", "doc_key")
    )


def _short_list_pairs(candidates: DataFrame) -> DataFrame:
    """Pair nodes that share a short posting list. Each value adds at most a few pairs per node."""
    members = F.col("members")
    return (
        candidates.select("node", F.explode("short_lists").alias("value"))
        .groupBy("value")
        .agg(F.sort_array(F.collect_list("node")).alias("members"))
        .select(members, F.posexplode(members).alias("place", "one"))
        .select("one", F.explode(F.slice(members, 1, F.col("place"))).alias("other"))
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    Full shingle sets are joined only to pairs whose sketch estimate is high enough.
    """
    sides = ("one", "other")

    def join_sides(df: DataFrame, column: str) -> DataFrame:
        for side in sides:
            values = candidates.select(
                F.col("node").alias(side), F.col(column).alias(f"of_{side}")
            )
            df = df.join(values, side)
        return df

    common = F.array_intersect("of_one", "of_other")
    union_sketch = F.slice(
        F.sort_array(F.array_union("of_one", "of_other")), 1, rule.sketch_size
    )
    n_shared = F.size(F.array_intersect(union_sketch, common))
    filtered = join_sides(pairs, "sketch").filter(
        n_shared >= rule.least_shared(F.size(union_sketch))
    )

    total_size = F.size("of_one").cast("long") + F.size("of_other")
    is_match = crowded_lists.meets_jaccard_threshold(
        F.size(common), total_size, rule.similarity_percent
    )
    return (
        join_sides(filtered.select(*sides), "shingles").filter(is_match).select(*sides)
    )


def _find_component_roots(candidates: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the smallest node in its component.

    Unresolved lists are processed in chunks. The chunk size grows whenever an attempt fails to
    halve the ``outsiders`` count, until a single attempt covers every list in full.
    """
    percent = rule.similarity_percent
    lists = crowded_lists.build_prefix_lists(candidates.filter("crowded"), percent)
    pairs = _short_list_pairs(candidates).union(
        crowded_lists.pairs_with_centre(lists, percent)
    )
    roots = connected_components(_verify_pairs(pairs.distinct(), candidates, rule))

    chunk_size = rule.outsiders_per_part
    prev_outsiders = inf
    for attempt in count():
        members = crowded_lists.with_roots(lists, roots)
        unresolved = crowded_lists.find_unresolved_lists(members)
        max_outsiders = unresolved.agg(F.max("outsiders")).first()[0] or 0
        if max_outsiders > prev_outsiders / 2:
            chunk_size *= 4
        if max_outsiders:
            pairs = crowded_lists.pairs_across_groups(
                members, unresolved, percent, chunk_size, attempt
            )
            if not (
                new_edges := materialize(_verify_pairs(pairs, candidates, rule))
            ).isEmpty():
                roots = connected_components(roots.union(new_edges))
        if max_outsiders <= chunk_size:
            return roots
        prev_outsiders = max_outsiders


def _nodes_with_representative(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return every node with its representative (``keeper``), the first document in its group."""
    nodes = _build_sketches(docs, rule)
    candidates = _find_candidate_nodes(docs, nodes, rule)
    members = materialize(
        candidates.join(_find_component_roots(candidates, rule), "node", "left").select(
            "node", "first", F.coalesce("root", "node").alias("root")
        )
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("keeper"))
    grouped = lookup_join(members, representatives, "root", spread_by=["node"]).select(
        "node", "keeper"
    )
    return nodes.join(grouped, "node", "left").withColumn(
        "keeper", F.coalesce("keeper", "first")
    )


def near_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    kept. Null texts and texts without words match nothing. Duplicate rows are preserved. Null ids
    sort last, and a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    groups = _nodes_with_representative(docs, rule).select(
        "text_key",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
    )
    keyed_docs = select_id_and_text(docs).select(
        "doc_id", _text_key().alias("text_key")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (
        keyed_docs.join(groups, "text_key").drop("text_key").withColumn("kept", is_kept)
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = DEFAULT_RULE
) -> DataFrame:
    """Keep exactly one row per group, unchanged, choosing one with the smallest ``doc_id``.

    Rows with the same id and text are deduplicated. Documents without words form their own groups.
    """
    key = unique_column_name(docs, "doc_key")
    representatives = _nodes_with_representative(docs, rule).filter(
        F.col("keeper.key") == F.col("first.key")
    )
    # Duplicates are dropped before the shuffle, so a heavily repeated row cannot skew the join.
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(representatives.select(F.col("first.key").alias(key)), key, "left_semi")
        .drop(key)
    )
