"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language assigns a probability to every piece. The forward algorithm sums a text's likelihood
over all segmentations of its words, and the probabilities are fitted to that same likelihood by
expectation maximisation (EM). Words are lower-cased and stripped of non-letters, so digits and
punctuation have no effect. Prediction requires no shuffle.

The posterior only ranks the trained languages: a text in an unknown script is assigned the most
frequent one, with its share of the corpus as the score. Each word is therefore also scored against
a uniform baseline, and counts as familiar only if it is more likely under the predicted language.
"""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.errors import InputError
from levymill.llm.documents import (
    limit_arrow_batch_size,
    unique_column_name,
    sanitize_text,
)
from levymill.llm.piece_lattice import PieceTrie
from levymill.llm.vocabulary import Vocabulary
from levymill.llm.words import TokenizedBatch, split_words, sum_segments
from levymill.storage import materialize

UNDETERMINED = "und"

DOCS_PER_LANGUAGE = 1000
ITERATIONS = 3
MIN_SCORE = 0.65
MIN_FAMILIAR_SHARE = 0.1
# Bounds the model size: it holds one value per language and piece, and is copied to every task.
MAX_LANGUAGES = 512
# Smoothing: the share of each language's probability mass spread uniformly over all pieces.
_UNSEEN_SHARE = 0.01
_PREDICTION_COLUMNS = ("lang_pred", "score", "familiar")


class LanguageIdModel(NamedTuple):
    """Languages in sorted order, their priors, and a column of piece probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie


def _extract_letter_words(texts: pa.Array) -> TokenizedBatch:
    words = split_words(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
    )
    encoded = letters.dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def _split_batches_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(sample: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _split_batches_by_language(batches):
            words = _extract_letter_words(rows["text"])
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            languages = np.full(len(counts), language)
            yield pa.record_batch(
                {"language": languages, "word": words.distinct, "n": counts}
            )

    partial_counts = limit_arrow_batch_size(sample).mapInArrow(
        count_words, "language long, word string, n long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM step, collecting at most one row per language and piece to the driver."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(probabilities.shape)
        for language, rows in _split_batches_by_language(batches):
            probs = probabilities[:, language]
            counts[:, language] += trie.expected_counts(
                rows["word"], rows["n"].to_numpy(), probs
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    expected_counts = word_counts.mapInArrow(count_pieces, "cell long, n double")
    totals = expected_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return ((1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / trie.size).astype(
        np.float32
    )


def fit_language_id(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageIdModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    Priors are computed from all labelled rows. Piece probabilities are fitted on the full texts of
    a hash-based sample of about ``docs_per_language`` documents per language, or on all of a
    language's documents if it has fewer.
    """
    sample_value = (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text"), sample_value
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    trie = PieceTrie(vocabulary.ranks)
    probabilities = np.full((trie.size, len(languages)), 1 / trie.size, np.float32)
    if languages:
        language = F.array_position(F.lit(languages), F.col("lang")) - 1
        fraction = F.lit([docs_per_language / doc_counts[name] for name in languages])[
            language
        ]
        sample = labelled.filter(F.col("draw") <= fraction)
        word_counts = materialize(
            _count_words(sample.select(language.alias("language"), "text"))
        )
        for _ in range(iterations):
            probabilities = _run_em_step(word_counts, trie, probabilities)
    log_priors = np.log([doc_counts[name] for name in languages])
    return LanguageIdModel(languages, log_priors, probabilities, trie)


def _familiar_shares(
    words: TokenizedBatch, above_baseline: np.ndarray, language: np.ndarray
) -> np.ndarray:
    """Return each text's share of word bytes that score above the baseline in its language."""
    sizes = pc.binary_length(words.distinct).to_numpy()[words.codes]
    is_familiar = above_baseline[words.codes, language[words.owners()]]
    familiar, total = (
        sum_segments(part, words.offsets) for part in (sizes * is_familiar, sizes)
    )
    return familiar / np.maximum(total, 1)


def _prediction(model: LanguageIdModel) -> Column:
    """Build a struct column of ``lang_pred``, ``score`` and ``familiar`` from ``text`` only."""
    languages, log_priors, fitted_probs, trie = model
    if not languages:
        defaults = zip(_PREDICTION_COLUMNS, (UNDETERMINED, 0.0, 0.0), strict=True)
        return F.struct(*[F.lit(value).alias(name) for name, value in defaults])
    probabilities = np.insert(fitted_probs, 0, 1 / trie.size, axis=1)

    @F.arrow_udf("struct<lang_pred: string, score: double, familiar: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        words = _extract_letter_words(texts)
        baseline, word_ll = np.hsplit(
            trie.log_likelihoods(words.distinct, probabilities), [1]
        )
        text_ll = [
            sum_segments(column[words.codes], words.offsets) for column in word_ll.T
        ]
        log_joint = np.column_stack(text_ll) + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        best = log_joint.argmax(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        labels = pc.if_else(has_letter, pa.array(languages).take(best), UNDETERMINED)
        scores = pc.if_else(has_letter, posterior, 0.0)
        familiar = pc.if_else(
            has_letter, _familiar_shares(words, word_ll > baseline, best), 0.0
        )
        return pa.StructArray.from_arrays(
            [labels, scores, familiar], _PREDICTION_COLUMNS
        )

    return predict_batch(sanitize_text())


def predict_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``familiar``.

    ``score`` is the posterior probability, and ``familiar`` is the share of the text made up of
    familiar words. Null texts and texts without letters get ``und`` with both set to 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    predictions = limit_arrow_batch_size(docs).select(
        "doc_id", _prediction(model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_familiar_share: float = MIN_FAMILIAR_SHARE,
) -> DataFrame:
    """Keep the rows, unchanged, that are in one of ``languages`` and meet both thresholds.

    ``languages`` defaults to all of the model's languages. Texts without letters are always
    dropped. A model with no languages cannot classify the remaining texts, so they are all kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "prediction")
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    language, score, familiar = (
        F.col(pred_col)[field] for field in _PREDICTION_COLUMNS
    )
    condition = (
        language.isin(allowed) & (score >= min_score) & (familiar >= min_familiar_share)
    )
    return (
        limit_arrow_batch_size(docs)
        .withColumn(pred_col, _prediction(model))
        .filter(condition)
        .drop(pred_col)
    )
