import random
from itertools import combinations

from pyspark.sql import functions as F

from levymill.llm import crowded_lists, queries
from levymill.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    near_duplicate_groups,
)
from levymill.llm.shingles import shingle_hashes
from levymill.operators.graphs import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_doc_ids,
    random_words,
    tokenize,
)
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    open_duckdb,
)


def get_shingles(text):
    words = tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, cluster in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        min_doc_id = min(
            (rows[n][0] for n in cluster if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["the", f"edit{rng.random()}"])
    return " ".join(words)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = random_words("threshold", 20)
    texts = [" ".join(words[:length]) for length in (20, 16, 13, 10)]
    clusters_df = near_duplicate_groups(make_documents(spark, with_doc_ids(texts)))
    assert collect_by_key(clusters_df, "doc_id", "n_shingles", "component_id") == {
        0: (16, 0),
        1: (12, 0),
        2: (9, 0),
        3: (6, 3),
    }


def test_large_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(1)
    short, long, passage, chain = (
        random_words(seed, n) for seed, n in enumerate((60, 500, 90, 1500))
    )
    texts = [apply_random_edits(short, rng, rng.randint(1, 3)) for _ in range(150)]
    texts += [apply_random_edits(long, rng, rng.randint(5, 14)) for _ in range(80)]
    texts += [
        " ".join(passage + random_words(f"own{n}", rng.randint(8, 40)))
        for n in range(120)
    ]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 1300, 27)]
    texts += [
        apply_random_edits(random_words(f"pair{n // 2}", 300), rng, rng.randint(3, 6))
        for n in range(120)
    ]
    texts += texts[:30]
    rng.shuffle(texts)
    rule = NearDuplicateRule(outsiders_per_part=16)
    clusters_df = near_duplicate_groups(
        make_documents(spark, with_doc_ids(texts)), rule
    )
    assert_same_rows(
        collect_multiset(clusters_df), brute_force_clusters(with_doc_ids(texts))
    )


def test_candidate_pair_count_is_linear_for_large_cluster(spark):
    rng = random.Random(2)
    original = random_words("original", 150)
    texts = [" ".join(original)] + [
        apply_random_edits(original, rng, rng.randint(1, 9)) for _ in range(1500)
    ]
    shingles_df = (
        make_documents(spark, with_doc_ids(texts))
        .select(
            F.col("doc_id").alias("node"), shingle_hashes(F.col("text"), 5).alias("set")
        )
        .select("node", "set.size", F.col("set.hashes").alias("shingles"))
    )
    prefix_lists_df = crowded_lists.build_prefix_lists(shingles_df, 75)
    centre_pairs_df = crowded_lists.pairs_with_centre(prefix_lists_df, 75).distinct()
    members_df = crowded_lists.with_roots(
        prefix_lists_df, connected_components(centre_pairs_df)
    )
    unresolved_df = crowded_lists.find_unresolved_lists(members_df)
    cross_group_pairs_df = crowded_lists.pairs_across_groups(
        members_df, unresolved_df, 75, len(texts), seed=0
    )
    assert 500 < centre_pairs_df.count() + cross_group_pairs_df.count() < 3 * len(texts)


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        collect_multiset(near_duplicate_groups(odd_docs)),
        brute_force_clusters(EDGE_CASE_ROWS),
    )


def test_keeps_one_unmodified_row_per_cluster(spark, odd_docs):
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row != EDGE_CASE_ROWS[7]
    ]
    assert_same_rows(
        collect_multiset(drop_near_duplicates(odd_docs)),
        collect_multiset(make_documents(spark, expected)),
    )


def test_exact_duplicates_are_removed_before_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(None, "a row that comes again and again"), (1, "and one that does not")]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows[:1] * 500 + rows))
    plan = deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate [doc_key_")
    assert collect_multiset(deduplicated_df) == collect_multiset(
        make_documents(spark, rows)
    )


def test_empty_table(no_docs):
    assert not collect_multiset(near_duplicate_groups(no_docs))


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicates(spark, medium_dir)
    assert_matches_sql(result, open_duckdb(medium_dir), queries.NEAR_DUPLICATES_SQL)
