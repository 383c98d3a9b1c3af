import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levymill.llm import queries
from levymill.llm.language_id import (
    MIN_SCORE,
    fit_language_id,
    filter_by_language,
    predict_language,
)
from levymill.llm.piece_lattice import RUN_BYTES, PieceTrie
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_words
from tests.support.frames import assert_same_rows, collect_multiset, collect_by_key

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"\xc3\xa9",
]
WORDS = ["abab", "a", "bé", "ababab"]
LETTERS = {"latin": "abcdefgx", "greek": "αβγδεζηθ"}


def segmentations(content):
    if not content:
        yield []
    for end in range(1, len(content) + 1):
        if content[:end] in PIECES:
            for rest in segmentations(content[end:]):
                yield [PIECES.index(content[:end]), *rest]


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark, multilingual):
    rows = [
        (n, " ".join(random_words(n, 50, LETTERS[lang])), lang)
        for lang in LETTERS
        for n in range(9)
    ]
    rows += [(None, None, "greek"), (None, "", "latin"), (50, "ωωω", None)]
    return fit_language_id(
        make_documents(spark, rows), multilingual, docs_per_language=5
    )


def test_forward_backward_sums_over_all_segmentations():
    probabilities = np.random.default_rng(4).dirichlet(np.ones(len(PIECES)), 2).T
    likelihoods, counts = [], Counter()
    for frequency, word in enumerate(WORDS, start=1):
        scored_paths = [
            (path, probabilities[path].prod(axis=0))
            for path in segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(path_prob for _, path_prob in scored_paths))
        for path, path_prob in scored_paths:
            for piece in path:
                counts[piece] += frequency * path_prob[0] / likelihoods[-1][0]

    trie, words = PieceTrie(PIECES), pa.array(WORDS)
    assert trie.log_likelihoods(words, probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    expected_counts = trie.expected_counts(words, np.arange(1, 5), probabilities[:, 0])
    assert expected_counts == pytest.approx(
        [counts[piece] for piece in range(len(PIECES))]
    )


def test_scores_every_byte_of_long_word():
    length = 100 * RUN_BYTES + 5
    uniform_probs = np.full((len(PIECES), 1), 1e-6)
    log_likelihoods = PieceTrie(PIECES).log_likelihoods(
        pa.array(["z" * length, ""]), uniform_probs
    )
    assert log_likelihoods[:, 0] == pytest.approx([(length + 1) * math.log(1e-6), 0])


def test_edge_case_rows(odd_docs, model):
    predictions = predict_language(odd_docs, model)
    result = predictions.select(
        "doc_id", F.col("lang_pred") != "und", F.col("score").between(0.5, 1)
    )
    assert_same_rows(
        collect_multiset(result),
        [
            (doc_id, has_letter(text), has_letter(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    text = " ".join(
        random_words(1, 3000, LETTERS["latin"])
        + random_words(2, 9000, LETTERS["greek"])
    )
    predictions = predict_language(make_documents(spark, [(1, text, "latin")]), model)
    assert collect_by_key(predictions, "doc_id", "lang_pred", "score") == {
        1: ("greek", 1.0)
    }


def test_tie_resolves_to_first_language_and_is_filtered_out(spark, multilingual):
    docs = make_documents(spark, [(1, "same words", "b"), (1, "same words", "a")])
    tied_model = fit_language_id(docs, multilingual, iterations=1)
    assert collect_multiset(predict_language(docs, tied_model)) == {
        (1, "a", 0.5, 1.0): 2
    }
    assert not collect_multiset(filter_by_language(docs, tied_model))


def test_filter_preserves_rows_in_requested_languages(spark, model):
    rows = [(1, "αβγ δεζ"), (2, "abc def"), (2, "abc def"), (3, "123"), (4, None)]
    docs = make_documents(spark, rows)
    assert collect_multiset(filter_by_language(docs, model)) == collect_multiset(
        make_documents(spark, rows[:3])
    )
    assert collect_multiset(filter_by_language(docs, model, ["greek"]), "doc_id") == {
        (1,): 1
    }


def test_filter_rejects_unseen_script_predicted_as_majority_language(
    spark, multilingual
):
    langs = ["latin"] * 9 + ["greek"]
    rows = [
        (n, " ".join(random_words(n, 50, LETTERS[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    imbalanced_model = fit_language_id(
        make_documents(spark, rows), multilingual, iterations=1
    )
    unseen_script_rows = [(20, "ეს სულ სხვა ენაა"), (21, "これは別の言語です" * 2000)]
    mixed_script_row = (22, f"{rows[0][1]} {unseen_script_rows[0][1]}")
    docs = make_documents(spark, [*rows, *unseen_script_rows, mixed_script_row])

    predictions = collect_by_key(
        predict_language(docs, imbalanced_model),
        "doc_id",
        "lang_pred",
        "score",
        "familiar",
    )
    assert predictions[20][0] == "latin" and predictions[20][1] > MIN_SCORE
    assert (
        predictions[20][2] == predictions[21][2] == 0
        and 0.5 < predictions[22][2] < predictions[0][2]
    )
    assert collect_multiset(
        filter_by_language(docs, imbalanced_model)
    ) == collect_multiset(make_documents(spark, [*rows, mixed_script_row]))


def test_unlabeled_training_data_and_empty_input(
    odd_docs, no_docs, multilingual, model
):
    untrained_model = fit_language_id(odd_docs, multilingual)
    assert set(
        collect_multiset(
            predict_language(odd_docs, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert filter_by_language(odd_docs, untrained_model).count() == sum(
        has_letter(text) for _, text in EDGE_CASE_ROWS
    )
    assert not collect_multiset(predict_language(no_docs, model))


def test_held_out_accuracy(spark, medium_dir, sample_docs):
    predictions = collect_by_key(
        queries.predicted_languages(spark, medium_dir),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    held_out_docs = [
        doc for doc in sample_docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert sum(is_held_out for is_held_out, _ in predictions.values()) == len(
        held_out_docs
    )
    num_correct = sum(
        predictions[doc["doc_id"]] == (True, doc["lang"]) for doc in held_out_docs
    )
    assert num_correct >= 0.97 * len(held_out_docs)
