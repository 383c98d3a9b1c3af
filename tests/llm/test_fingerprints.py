import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levymill.llm.fingerprints import (
    fingerprint_similarity,
    compute_weighted_minhash,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, random_words, tokenize
from tests.support.frames import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    make_df,
)

WORDS = random_words("terms", 60)


def generalised_jaccard(left_text, right_text):
    a, b = (
        Counter({word: 1 + math.log(n) for word, n in Counter(tokenize(text)).items()})
        for text in (left_text, right_text)
    )
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize(
    "other",
    [
        WORDS,
        WORDS[:50],
        WORDS * 3,
        WORDS * 40,
        WORDS[:10] * 9 + WORDS[30:],
        random_words("else", 60),
    ],
    ids=["same", "part", "tripled", "heavy", "reweighted", "unrelated"],
)
def test_collision_rate_approximates_generalised_jaccard(other):
    texts = [" ".join(WORDS), " ".join(other)]
    left_signature, right_signature = compute_weighted_minhash(pa.array(texts), 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        generalised_jaccard(*texts), abs=0.025
    )


def test_fingerprint_depends_only_on_text(odd_docs):
    result = with_fingerprint(odd_docs)
    expected = [
        (doc_id, compute_weighted_minhash(pa.array([text or ""]), 64).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_multiset(result, "doc_id", "fingerprint"), expected)
    assert collect_multiset(result.drop("fingerprint")) == collect_multiset(odd_docs)
    assert dict(expected)[1] == dict(expected)[3] == bytes(256)


def test_fingerprint_similarity(spark):
    pairs = [("a b", "B  a"), ("a", "b"), (None, ""), ("", "a"), ("a b c d", "a b c e")]
    pairs_df = make_df(
        spark,
        "n long, one string, other string",
        *[(n, *p) for n, p in enumerate(pairs)]
    )
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    similarities = collect_by_key(
        pairs_df.withColumn(
            "near", fingerprint_similarity(F.col("one"), F.col("other"))
        ),
        "n",
        "near",
    )
    assert similarities == {0: 1, 1: 0, 2: 1, 3: 0, 4: pytest.approx(0.6, abs=0.2)}


def test_empty_table(no_docs):
    assert not collect_multiset(with_fingerprint(no_docs))
