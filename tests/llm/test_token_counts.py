from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from levymill.errors import InputError
from levymill.llm.bpe import SPLIT_PATTERN
from levymill.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
    revision_deltas,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support.frames import assert_same_rows, collect_multiset

WEB = [(20, "Hello world", "en", "web"), (21, "Grüße aus Köln", "de", "web")]
BOOKS = [(22, "Call me later.", "en", "books")]


def expected_token_counts(vocabulary, rows):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    doc_counts = Counter()
    token_counts = Counter()
    byte_counts = Counter()
    for row in rows:
        _, text, lang, source = (*row, None, None)[:4]
        key = (source, lang, vocabulary.version)
        doc_counts[key] += 1
        token_counts[key] += len(reference_encoding.encode_ordinary(text or ""))
        byte_counts[key] += len((text or "").encode())
    return [
        (*key, doc_counts[key], token_counts[key], byte_counts[key])
        for key in doc_counts
    ]


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


@pytest.fixture
def counts(spark, vocabulary):
    return lambda rows, vocab=vocabulary: count_tokens(
        make_documents(spark, rows), vocab
    )


def test_incremental_totals_match_full_recompute(
    rollup, counts, vocabulary, multilingual
):
    updated_rows = [(20, "Hello again, world", "en", "news")]
    rollup.commit(inserted(counts(EDGE_CASE_ROWS + WEB + BOOKS)), 1)
    assert_same_rows(
        collect_multiset(rollup.totals()),
        expected_token_counts(vocabulary, EDGE_CASE_ROWS + WEB + BOOKS),
    )

    rollup.commit(
        deletion_deltas(counts(BOOKS)).union(
            revision_deltas(counts(WEB[:1]), counts(updated_rows))
        ),
        2,
    )
    rollup.commit(revision_deltas(counts(WEB[1:]), counts(WEB[1:], multilingual)), 3)
    expected = expected_token_counts(
        vocabulary, EDGE_CASE_ROWS + updated_rows
    ) + expected_token_counts(multilingual, WEB[1:])
    assert_same_rows(collect_multiset(rollup.totals()), expected)


def test_commit_is_idempotent_across_restarts(
    spark, tmp_path, rollup, counts, vocabulary
):
    assert rollup.commit(inserted(counts(WEB)), 1)
    assert rollup.commit(inserted(counts([])), 3)
    restarted = TokenRollup(spark, str(tmp_path))
    assert not restarted.commit(inserted(counts(WEB)), 1)
    with pytest.raises(InputError, match="batch 2"):
        restarted.commit(inserted(counts(BOOKS)), 2)
    assert_same_rows(
        collect_multiset(restarted.totals()), expected_token_counts(vocabulary, WEB)
    )


def test_failed_batch_is_not_committed_and_can_be_retried(rollup, counts, vocabulary):
    failing_df = inserted(counts(WEB)).withColumn(
        "n_docs", F.raise_error("lost").cast("long")
    )
    with pytest.raises(PySparkException, match="lost"):
        rollup.commit(failing_df, 1)
    assert not collect_multiset(rollup.totals())
    assert rollup.commit(inserted(counts(WEB)), 1)
    assert_same_rows(
        collect_multiset(rollup.totals()), expected_token_counts(vocabulary, WEB)
    )


def test_handles_delete_arriving_before_insert(rollup, counts):
    rollup.commit(deletion_deltas(counts(BOOKS)), 1)
    assert collect_multiset(rollup.totals(), "n_docs", "n_tokens") == {(-1, -4): 1}
    rollup.commit(inserted(counts(BOOKS)), 2)
    assert not collect_multiset(rollup.totals())
