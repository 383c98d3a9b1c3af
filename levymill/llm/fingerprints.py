"""Document fingerprints using consistent weighted sampling (weighted MinHash).

A text is a bag of terms: its words, split on ASCII whitespace with A to Z lower-cased, each with
weight ``1 + ln(occurrences)``. Every sample of a fingerprint selects one term and its quantised
weight, using gamma variates that depend only on the term (Ioffe, "Improved Consistent Sampling,
Weighted Minhash and L1 Sketching", 2010). Two texts match on a sample with a probability equal to
their generalised Jaccard similarity: the sum of minimum weights over the sum of maximum weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.llm.documents import limit_arrow_batch_size, sanitize_text
from levymill.llm.words import extend_hash, split_words

SAMPLES = 64
SAMPLE_BYTES = 4

# One 64-bit hash yields four 16-bit uniform variates, and each sample needs five variates.
_SAMPLES_PER_DRAW = 4
_UNIFORMS = 5


def _draw_samples(
    terms: np.ndarray, log_weights: np.ndarray, draw: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each weighted term's cost and quantised weight for four samples.

    Each sample selects the term with the lowest cost.
    """

    def uniform(index: int) -> np.ndarray:
        bits = extend_hash(terms, np.uint64(draw * _UNIFORMS + index)).view(np.uint16)
        return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)

    # The negative log of a product of two uniform variates follows Gamma(2, 1).
    width = -np.log(uniform(0) * uniform(1))
    scale = -np.log(uniform(2) * uniform(3))
    shift = uniform(4)
    step = np.floor(log_weights / width + shift)
    cost = scale * np.exp(width * (shift - step - 1))
    return cost.reshape(-1, _SAMPLES_PER_DRAW).T, step.reshape(-1, _SAMPLES_PER_DRAW).T


def compute_weighted_minhash(texts: pa.Array, n_samples: int) -> np.ndarray:
    """Return one signature of 32-bit samples per text, all zeros for a text without words."""
    words = split_words(texts)
    signatures = np.zeros((len(texts), n_samples), ">u4")
    if not len(words.codes):
        return signatures
    # Assign term ids in hash order so that ties break the same way in every batch.
    hashes, term_ids = np.unique(words.hashes(), return_inverse=True)
    postings, counts = np.unique(
        words.owners() << 32 | term_ids[words.codes], return_counts=True
    )
    text_indices, starts = np.unique(postings >> 32, return_index=True)
    # Deduplicate (term, count) pairs so that texts with the same term weight share its draws.
    pairs, posting_to_pair = np.unique(
        (postings & 0xFFFFFFFF) << 32 | counts, return_inverse=True
    )
    terms = hashes[pairs >> 32]
    pair_indices = np.arange(len(pairs))
    log_weights = np.log1p(np.log(pairs & 0xFFFFFFFF)).astype(np.float32)
    log_weights = np.repeat(log_weights, _SAMPLES_PER_DRAW)

    for draw in range(n_samples // _SAMPLES_PER_DRAW):
        for lane, (cost, step) in enumerate(
            zip(*_draw_samples(terms, log_weights, draw), strict=True)
        ):
            # Positive floats sort like their bits, so the min of (cost, index) gives the argmin.
            sort_keys = cost.view(np.int32).astype(np.int64) << 32 | pair_indices
            argmin = (
                np.minimum.reduceat(sort_keys[posting_to_pair], starts) & 0xFFFFFFFF
            )
            sample = extend_hash(~terms[argmin], step[argmin].astype(np.uint64))
            signatures[text_indices, draw * _SAMPLES_PER_DRAW + lane] = (
                sample >> np.uint64(32)
            )
    return signatures


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    n_samples: int = SAMPLES,
) -> DataFrame:
    """Add or replace a binary column with the fingerprint of a text column, without a shuffle.

    Identical texts have identical fingerprints. Texts that are null or have no words get an
    all-zero fingerprint. All rows and other columns are preserved.
    """
    if n_samples <= 0 or n_samples % _SAMPLES_PER_DRAW:
        raise ValueError(f"samples must be a positive multiple of {_SAMPLES_PER_DRAW}")

    @F.arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in compute_weighted_minhash(texts, n_samples)],
            pa.binary(),
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, compute_fingerprints(sanitize_text(text_col))
    )


def fingerprint_similarity(
    left: Column, right: Column, n_samples: int = SAMPLES
) -> Column:
    """Return the fraction of matching samples (0 to 1), or null if either fingerprint is null."""

    def count_match(acc: Column, start: Column) -> Column:
        is_match = F.substring(left, start, SAMPLE_BYTES) == F.substring(
            right, start, SAMPLE_BYTES
        )
        return acc + is_match.cast("int")

    starts = F.sequence(F.lit(1), F.lit(n_samples * SAMPLE_BYTES), F.lit(SAMPLE_BYTES))
    return F.aggregate(starts, F.lit(0), count_match) / n_samples
