"""Word shingle sets, represented as sorted 64-bit hashes from a single hash function."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.llm.words import extend_hash, to_list_array, split_words


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes()[words.codes]
    lengths = np.diff(words.offsets)
    words_remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, width):
        extended = extend_hash(shingles, np.roll(hashes, -offset))
        shingles = np.where(words_remaining > offset, extended, shingles)

    shingle_sets = []
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    for start, count in zip(words.offsets.tolist(), counts.tolist(), strict=False):
        ordered = np.sort(shingles[start : start + count].view(np.int64))
        shingle_sets.append(
            np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1]))
        )
    return shingle_sets


def shingle_hashes(text: Column, width: int, bottom_k: int | None = None) -> Column:
    """Return the ``size`` of a text's shingle set and its sorted ``hashes``.

    If ``bottom_k`` is set, ``hashes`` is limited to that many of the smallest values. A text with
    fewer than ``width`` words has one shingle, and a text with no words has none.
    """

    @F.arrow_udf("struct<size: long, hashes: array<long>>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = _hash_shingle_sets(texts, width)
        sketches = [hashes[:bottom_k] for hashes in shingle_sets]
        sizes = pa.array(list(map(len, shingle_sets)), pa.int64())
        hashes = to_list_array(np.concatenate(sketches), list(map(len, sketches)))
        return pa.StructArray.from_arrays([sizes, hashes], ["size", "hashes"])

    return hash_shingles(text)
