import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from levymill.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_doc_ids
from tests.support.frames import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    make_df,
)


@pytest.fixture(scope="module")
def published(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def expected_ids(reference_tokenizer, rows):
    return [
        (doc_id, tuple(reference_tokenizer.encode_ordinary(text or "")))
        for doc_id, text in rows
    ]


@settings(deadline=None)
@given(st.text("aeinrst", min_size=1, max_size=60) | st.text("éß漢a", min_size=1))
def test_merge_bytes_matches_tiktoken(vocabulary, published, word):
    assert bpe.merge_bytes(
        word.encode(), vocabulary.ranks
    ) == published.encode_ordinary(word)


@pytest.mark.parametrize(("chunk", "overlap"), [(4, 4), (16, 8), (50, 20)])
def test_encoding_is_exact_across_chunk_boundaries(
    spark, vocabulary, published, chunk, overlap
):
    rng = random.Random(chunk)
    parts = [
        "'",
        "'s",
        "'re",
        "'ll",
        "l",
        "e",
        " ",
        "  ",
        "\n",
        "\n\n",
        "!",
        "7",
        "word",
        "é",
        "🙂",
    ]
    parts += ["\x1c", "\u00a0", " " * 30, "z" * 70, "-" * 40]
    rows = with_doc_ids(
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)
    )
    encoded = bpe.encode(make_documents(spark, rows), vocabulary, chunk, overlap)
    assert_same_rows(collect_multiset(encoded), expected_ids(published, rows))


@pytest.mark.parametrize("sizes", [(), (16, 8)])
def test_edge_case_rows_round_trip(odd_docs, vocabulary, published, sizes):
    encoded = bpe.encode(odd_docs, vocabulary, *sizes, verify=True)
    result = encoded.withColumn(
        "bytes", bpe.decode_to_bytes(F.col("token_ids"), vocabulary)
    )
    expected = [
        (*row, (text or "").encode())
        for row, (_, text) in zip(
            expected_ids(published, EDGE_CASE_ROWS), EDGE_CASE_ROWS, strict=True
        )
    ]
    assert_same_rows(collect_multiset(result), expected)


def test_long_text_is_split_into_segments(spark):
    texts = make_df(spark, "doc_id long, text string", (1, "some words here " * 100))
    assert bpe._build_aligned_segments(texts, 100, 20).count() == 16


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    rows = with_doc_ids([[partial_utf8_id], [], None, [5, 10**6], [-1], [None]])
    decoded = make_df(spark, "n long, ids array<int>", *rows).withColumn(
        "bytes", bpe.decode_to_bytes(F.col("ids"), vocabulary)
    )
    assert collect_by_key(decoded, "n", "bytes") == dict(
        with_doc_ids([b"\xc3", b"", None, None, None, None])
    )


def test_verify_raises_on_ambiguous_vocabulary(spark, vocabulary):
    ambiguous_vocabulary = vocabulary._replace(
        ranks=vocabulary.ranks | {b"a": vocabulary.ranks[b"b"]}
    )
    with pytest.raises(PythonException, match="do not decode"):
        bpe.encode(
            make_documents(spark, [(1, "a")]), ambiguous_vocabulary, verify=True
        ).collect()


def test_empty_table(no_docs, vocabulary):
    assert not collect_multiset(bpe.encode(no_docs, vocabulary))


def test_round_trip_query(spark, medium_dir, sample_docs, published):
    def build_expected_row(doc):
        ids = published.encode_ordinary(doc["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )

    assert_same_rows(
        collect_multiset(queries.bpe_round_trip(spark, medium_dir)),
        map(build_expected_row, sample_docs),
    )
