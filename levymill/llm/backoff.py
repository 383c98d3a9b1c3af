"""Build and traverse the part of an n-gram backoff automaton reachable from a block of texts.

States are the histories seen in training. An n-gram seen in training is an arc from its history,
and every state has a failure arc to its history without the oldest word. The root has an arc for
every word. An end token terminates each text and is also the history of a text's first word.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + m(h) * P(w | shorter h)) / (c(h) + m(h))

The prior mass ``m`` grows with ``c(h)`` following Heaps' law for the number of distinct next words,
so the model only needs counts. The root uses additive smoothing, adding 0.5 to every count.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from levymill.llm.words import extend_hash, split_words

PRIOR_SCALE = 8.0
PRIOR_POWER = 0.75

_END_KEY = np.uint64(1)
_ROOT = 0
_LANE_TOKENS = 256


class NgramIndex(NamedTuple):
    """The sorted keys of a block's n-grams of one order, with an index by token position.

    ``ending_at`` holds the index of the n-gram that ends at each position, or -1 where the n-gram
    would cross into the previous text.
    """

    keys: np.ndarray
    key_bits: int
    ending_at: np.ndarray


def build_block_ngrams(
    texts: pa.Array, order: int, key_bits: int
) -> tuple[list[NgramIndex], np.ndarray]:
    """Return an n-gram index per order and each text's offset in the concatenated token stream.

    The stream starts with an end token, which the offsets do not count. Words have 64-bit keys.
    """
    words = split_words(texts)
    keys, word_ids = np.unique(np.append(words.hashes(), _END_KEY), return_inverse=True)
    tokens = word_ids.astype(np.int32)[
        np.insert(words.codes, words.offsets, len(word_ids) - 1)
    ]
    offsets = words.offsets + np.arange(len(words.offsets))
    max_lengths = np.arange(len(tokens)) + 1
    max_lengths[1:] -= np.repeat(offsets[:-1], np.diff(offsets))

    token_keys = hashes = keys[tokens]
    orders = [NgramIndex(keys, 64, tokens)]
    for length in range(2, order + 1):
        # A key is derived from the history key and the word, so no state has two arcs for one word.
        hashes = extend_hash(np.roll(hashes, 1), token_keys) >> (64 - key_bits)
        is_valid = max_lengths >= length
        ending_at = np.full(len(tokens), -1, np.int32)
        keys, ending_at[is_valid] = np.unique(hashes[is_valid], return_inverse=True)
        orders.append(NgramIndex(keys, key_bits, ending_at))
    return orders, offsets


def _prior_mass(counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * counts**PRIOR_POWER


class BackoffAutomaton:
    """An automaton built from a block's n-grams, training counts and unigram probabilities."""

    def __init__(
        self, orders: list[NgramIndex], counts: list[np.ndarray], root_probs: np.ndarray
    ):
        self._tokens = orders[0].ending_at
        self._n_words = len(root_probs)
        self._memory = len(orders) - 1
        # The root has one arc per word. Words seen in training lead to their own states.
        words = np.arange(self._n_words)
        is_state = (counts[0] > 0) & (self._memory > 0)
        targets = np.where(is_state, np.cumsum(is_state), _ROOT)
        arcs = [(words, root_probs, targets)]
        state_counts = np.append(1, counts[0][is_state])
        failures = np.full(len(state_counts), _ROOT)

        ngram_to_arc = words
        for level in range(1, len(orders)):
            ending_at = orders[level].ending_at
            lower_ids = orders[level - 1].ending_at
            pos = self._one_place_each(ending_at, counts[level] > 0)
            history = ngram_to_arc[lower_ids[pos - 1]]
            suffix = ngram_to_arc[lower_ids[pos]]
            # An n-gram can only appear seen without its history or suffix after a hash collision.
            is_valid = np.append(is_state, False)[history] & (suffix >= 0)
            pos = pos[is_valid]
            history = history[is_valid]
            suffix = suffix[is_valid]

            _, probs, lower_targets = arcs[-1]
            source = lower_targets[history]
            word = self._tokens[pos]
            count = counts[level][ending_at[pos]]
            prior = _prior_mass(history_count := state_counts[source])
            prob = (np.minimum(count, history_count) + prior * probs[suffix]) / (
                history_count + prior
            )
            # An n-gram that cannot be extended has the same target state as its suffix.
            is_state = (word != self._tokens[0]) & (level < self._memory)
            targets = np.where(
                is_state, len(failures) + np.cumsum(is_state) - 1, lower_targets[suffix]
            )
            arcs.append((source * self._n_words + word, prob, targets))
            state_counts = np.append(state_counts, count[is_state])
            failures = np.append(failures, lower_targets[suffix[is_state]])
            ngram_to_arc = np.full(len(counts[level]), -1, np.int32)
            ngram_to_arc[ending_at[pos]] = np.arange(len(pos))

        labels, probs, self._targets = map(np.concatenate, zip(*arcs, strict=True))
        self._arcs = pd.Index(labels)
        self._weights = np.log10(probs)
        prior = _prior_mass(state_counts)
        self._failures = failures
        self._backoffs = np.log10(prior / (state_counts + prior))

    @staticmethod
    def _one_place_each(ending_at: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one position for each n-gram selected by ``mask``, in stream order."""
        # The extra last entry absorbs the positions where no n-gram ends (index -1).
        positions = np.zeros(len(mask) + 1, np.int32)
        positions[ending_at] = np.arange(len(ending_at))
        return np.sort(positions[:-1][mask]).astype(np.int64)

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until an arc matches its word."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._n_words + words[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights

    def walk(self) -> np.ndarray:
        """Return the log10 probability of each token in the block, in one left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        few tokens, so each lane starts that far back to reach the right state by its first token.
        """
        weights = np.zeros((_LANE_TOKENS, -(-len(self._tokens) // _LANE_TOKENS)))
        starts = np.arange(0, len(self._tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT)
        for step in range(-self._memory, _LANE_TOKENS):
            weights[max(step, 0)] = self._advance(
                states, self._tokens.take(starts + step, mode="clip")
            )
        return weights.T.ravel()[1 : len(self._tokens)]
