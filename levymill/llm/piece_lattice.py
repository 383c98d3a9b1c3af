"""Vectorized forward-backward algorithm over all segmentations of words into vocabulary pieces.

Each word is prefixed with a space, as byte-level vocabularies expect. Long words are split into
chunks of at most ``RUN_BYTES`` bytes, and pieces never cross a chunk boundary. This prevents
double-precision underflow and keeps the cost per byte constant regardless of word length.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from levymill.llm.words import lengths_to_offsets

RUN_BYTES = 32
# Target batch size of one forward pass, as number of chunks times number of languages.
_CELLS = 65_536


class _Edges(NamedTuple):
    """Edges from byte ``start`` to ``end``: matching chunk indices (``runs``) and piece ids."""

    start: int
    end: int
    runs: np.ndarray
    pieces: np.ndarray


class _Lattice(NamedTuple):
    """A batch of chunks: the word index and length of each, and edges sorted by ``start``."""

    words: np.ndarray
    lengths: np.ndarray
    edges: list[_Edges]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return prefix probabilities summed over all segmentations, by position and chunk."""
        alpha = np.zeros(
            (self.lengths.max() + 1, len(self.words), *probabilities.shape[1:])
        )
        alpha[0] = 1
        for start, end, chunks, pieces in self.edges:
            alpha[end][chunks] += alpha[start].take(chunks, 0) * probabilities.take(
                pieces, 0
            )
        return alpha

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        return self.lengths, np.arange(len(self.words))


class PieceTrie:
    """Trie over a vocabulary that contains every single byte. Piece ids follow input order."""

    def __init__(self, pieces: Iterable[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        nodes, arcs = {b"": 0}, []
        for piece in piece_ids:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    arcs.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
                    nodes[piece[:end]] = len(nodes)
        self.size = len(piece_ids)
        # Arc n points to node n + 1, so a missing arc (index -1) maps to node 0.
        self._arcs = pd.Index(arcs)
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in nodes], np.int32
        )

    def _edges(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_Edges]:
        for start in range(lengths.max()):
            chunks = np.flatnonzero(lengths > start)
            end = start
            nodes = np.zeros(len(chunks), np.int64)
            while len(chunks):
                nodes = (
                    self._arcs.get_indexer(nodes << 8 | data[starts[chunks] + end]) + 1
                )
                pieces, end = self._piece_at[nodes], end + 1
                yield _Edges(start, end, chunks[pieces >= 0], pieces[pieces >= 0])
                is_active = (nodes > 0) & (lengths[chunks] > end)
                chunks = chunks[is_active]
                nodes = nodes[is_active]

    def _lattices(self, words: pa.Array, batch_size: int) -> Iterator[_Lattice]:
        """Split words into chunks and yield one lattice per batch. Empty words have no chunks."""
        data = np.frombuffer(" ".join(["", *words.to_numpy(False)]).encode(), np.uint8)
        sizes = pc.binary_length(words).to_numpy() + 1
        n_chunks = np.where(sizes > 1, -(-sizes // RUN_BYTES), 0)
        word_ids = np.repeat(np.arange(len(words)), n_chunks)
        offsets = (
            np.arange(len(word_ids)) - lengths_to_offsets(n_chunks)[word_ids]
        ) * RUN_BYTES
        starts = lengths_to_offsets(sizes)[word_ids] + offsets
        lengths = np.minimum(sizes[word_ids] - offsets, RUN_BYTES)
        by_length = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(word_ids), batch_size):
            chunks = by_length[batch_start : batch_start + batch_size]
            edges = list(self._edges(data, starts[chunks], lengths[chunks]))
            yield _Lattice(word_ids[chunks], lengths[chunks], edges)

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-probability under each column of piece probabilities."""
        totals = np.zeros((len(words), probabilities.shape[1]))
        for lattice in self._lattices(
            words, max(_CELLS // probabilities.shape[1], 1024)
        ):
            np.add.at(
                totals,
                lattice.words,
                np.log(lattice.forward(probabilities)[lattice.ends()]),
            )
        return totals

    def expected_counts(
        self, words: pa.Array, word_counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        counts = np.zeros(self.size)
        for lattice in self._lattices(words, _CELLS):
            alpha = lattice.forward(probabilities)
            beta = np.zeros_like(alpha)
            beta[lattice.ends()] = word_counts[lattice.words] / alpha[lattice.ends()]
            for start, end, chunks, pieces in reversed(lattice.edges):
                edge_beta = probabilities[pieces] * beta[end][chunks]
                beta[start][chunks] += edge_beta
                np.add.at(counts, pieces, alpha[start][chunks] * edge_beta)
        return counts
