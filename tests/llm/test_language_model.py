import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from levymill.llm import queries
from levymill.llm.backoff import PRIOR_POWER, PRIOR_SCALE
from levymill.llm.language_model import choose_key_bits, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, tokenize
from tests.support.frames import collect_multiset, collect_by_key

END_TOKEN = ""


class ReferenceLanguageModel:
    """Reference n-gram model that applies the smoothing formula directly, without states or arcs."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = [ngram for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word] for word in self.words)

    def grams(self, text):
        tokens = (END_TOKEN, *tokenize(text), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        prior = PRIOR_SCALE * max(context_count, 1) ** PRIOR_POWER
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text):
        ngrams = self.grams(text)
        num_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        unigram_score = sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            num_known,
            self.tokens,
            unigram_score,
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def assert_scores(result, rows, is_held_out, order=3):
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.scores(text)) for doc_id, text in rows
    ]

    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (str(row[:4]), row[-1]))

    for actual_row, expected_row in zip(
        sort_rows(collect_multiset(result).elements()), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "block_tokens", "fan"),
    [(1, 10**6, 9), (2, 2000, 99), (3, 2000, 3), (5, 9000, 2)],
)
def test_scores_match_reference_for_any_block_size_and_fanout(
    spark, order, block_tokens, fan
):
    rng = random.Random(order)
    texts = (" ".join(rng.choices("aabBcde", k=rng.randint(0, 30))) for _ in range(200))
    rows = EDGE_CASE_ROWS + list(enumerate(texts, start=100))
    docs = make_documents(spark, rows)
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = score_documents(docs, is_held_out, order, block_tokens, most_fan=fan)
    assert_scores(
        scored_df, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
    )


def test_key_collisions_have_negligible_effect_on_scores(spark):
    rng = random.Random(7)
    rows = [
        (n, " ".join(f"{rng.randrange(10**9)} the" for _ in range(90_000)))
        for n in range(4)
    ]
    scores_64_bit, scores_32_bit = (
        collect_by_key(
            score_documents(
                make_documents(spark, rows), F.col("doc_id") == 0, **options
            ),
            "doc_id",
            "score",
        )
        for options in ({"ngram_key_bits": 64}, {"ngram_key_bits": 32})
    )
    assert scores_32_bit != scores_64_bit and scores_32_bit == pytest.approx(
        scores_64_bit, rel=1e-3
    )


def test_key_width_grows_with_corpus_size_to_limit_collisions():
    corpus_sizes = [0, 10**8, 10**10, 10**12, 10**13]
    assert [
        choose_key_bits(num_tokens) for num_tokens in [*corpus_sizes, 10**15]
    ] == [52, 52, 54, 60, 64, 64]
    assert all(
        num_tokens / 2 ** choose_key_bits(num_tokens) < 1e-6
        for num_tokens in corpus_sizes
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a c", "b a b", ""], 3)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("b", "a"),
        ("new", "a"),
        ("a", "new"),
    ]:
        probabilities = [
            model.chance(context + word) for word in [*model.words, ("new",)]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_empty_training_set_and_empty_input(odd_docs, no_docs):
    untrained_scores = score_documents(odd_docs, F.lit(True))
    assert collect_multiset(
        untrained_scores, "n_known", "train_tokens", "base_score", "score"
    ) == {(0, 0, 0.0, 0.0): len(EDGE_CASE_ROWS)}
    assert not collect_multiset(score_documents(no_docs, F.lit(False)))


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_docs(
    spark, medium_dir, sample_docs
):
    scored_df = queries.language_model_scores(spark, medium_dir)
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    assert_scores(
        scored_df, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert (
        scored_df.filter("held_out")
        .agg(F.sum("score") - F.sum("base_score"))
        .first()[0]
        > 0
    )
