import random
import re

import pytest

from levymill.llm import queries
from levymill.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from levymill.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, make_documents, with_doc_ids
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    make_df,
    open_duckdb,
)

QUESTION = "which of these ten or more words would a careful reader quote"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Few WORDS"),
    (9, "few words"),
    (None, "école"),
    (3, None),
    (4, "?!"),
]


def make_benchmark(spark, items):
    return make_df(spark, "item_id long, text string", *items)


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**28])
def test_matches_brute_force_with_and_without_broadcast(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    rng = random.Random(3)

    def make_random_text(length):
        return "".join(
            rng.choice("aAÉé") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(length)
        )

    items = BENCHMARK_ITEMS + [
        (100 + length, make_random_text(length)) for length in (3, 6, 9, 10, 11, 40)
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, make_random_text(rng.randint(0, 200))) for n in range(100)
    ]
    rows += [
        (1000 + n, f"{make_random_text(3)}{item}") for n, (_, item) in enumerate(items)
    ]
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert_same_rows(
        collect_multiset(result.drop("spans")), brute_force_contamination(rows, items)
    )


def test_drops_contaminated_documents_and_preserves_clean_ones(spark, odd_docs):
    clean_rows = [
        row
        for row, contamination in zip(
            EDGE_CASE_ROWS, brute_force_contamination(EDGE_CASE_ROWS, BENCHMARK_ITEMS)
        )
        if not contamination[2]
    ]
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 4
    result = drop_contaminated(odd_docs, make_benchmark(spark, BENCHMARK_ITEMS))
    assert_same_rows(
        collect_multiset(result), collect_multiset(make_documents(spark, clean_rows))
    )


def test_removes_contaminated_spans(spark):
    texts = [
        f"Quiz: {QUESTION.upper()}? Just a few words, then more.",
        "few words",
        "Clean.",
        None,
    ]
    docs = make_documents(spark, with_doc_ids(texts))
    benchmark = make_benchmark(spark, BENCHMARK_ITEMS)
    assert collect_by_key(
        cut_contaminated_spans(docs, benchmark), "doc_id", "text"
    ) == dict(with_doc_ids(["Quiz? Just a, then more.", "", "Clean.", None]))
    spans = find_contamination(docs, benchmark).where("doc_id = 0").first().spans
    assert list(map(tuple, spans)) == [(1, 13), (15, 17)]


def test_empty_tables(spark, odd_docs, no_docs):
    assert not collect_multiset(
        find_contamination(no_docs, make_benchmark(spark, BENCHMARK_ITEMS))
    )
    assert collect_multiset(
        drop_contaminated(odd_docs, make_benchmark(spark, []))
    ) == collect_multiset(odd_docs)


def test_query_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(result, open_duckdb(medium_dir), queries.BENCHMARK_OVERLAP_SQL)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
