"""A batch of texts as flat arrays of words, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedBatch(NamedTuple):
    """The words of a batch. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every batch."""
        spelled = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
        )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lower-case A to Z and split at ASCII white space. The texts must not be null."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = parts.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    words_before = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    encoded = flat.filter(is_word).dictionary_encode()
    offsets = words_before[parts.offsets.to_numpy()]
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two offsets, which is zero where there are none."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Consecutive runs of values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: one-to-one on 64-bit values, and every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hash(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each word sequence with one more word at its end."""
    return splitmix64_finalize(sequences * np.uint64(0x9E3779B97F4A7C15) + words)
