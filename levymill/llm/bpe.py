"""Byte-level BPE: encode texts to token ids using overlapping chunks, and decode ids to bytes.

A long text is split into overlapping chunks, which are pre-tokenised in separate tasks. A scan that
starts inside a pre-token may be wrong at first, but the split pattern has no lookbehind, so two
scans agree from their first shared boundary onwards. Adjacent chunks are aligned at that boundary,
the resulting segments are encoded in parallel, and their ids are concatenated in order. If a
pre-token spans a whole overlap, its chunks stay in one segment. The result is therefore identical
to a single scan over the whole text. A text that fits in one chunk is never shuffled.
"""

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levymill.llm.documents import (
    document_key,
    select_id_and_text,
    limit_arrow_batch_size,
    repeated,
)
from levymill.llm.vocabulary import Vocabulary
from levymill.llm.words import to_list_array, lengths_to_offsets

# The published pre-tokenisation pattern for the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Truncating a text only affects boundaries within the longest contraction's length of the cut.
BOUNDARY_MARGIN = 3

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token to ids, merging the lowest-ranked pair first (leftmost on ties)."""
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Linked list of parts, indexed by start byte: each part's end and the previous part's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _PackedIdCache(dict):
    """A bounded cache that maps pre-tokens to their ids, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", merge_bytes(piece.encode(), self.ranks)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def _token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing null for unknown ids."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _concat_token_bytes(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    unknown_id = len(tokens) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    decoded = tokens.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(to_list_array(decoded, lengths), b""), None
    )


def encode_text(text: Column, vocabulary: Vocabulary, verify: bool = False) -> Column:
    """Encode a non-null text to token ids in a single scan within one task."""
    ranks = vocabulary.ranks
    tokens = _token_table(vocabulary) if verify else None

    @F.arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = regex.compile(SPLIT_PATTERN).findall
        get_ids = _PackedIdCache(ranks).__getitem__
        for texts in batches:
            packed = [
                b"".join(map(get_ids, split(t, concurrent=False)))
                for t in texts.to_pylist()
            ]
            ids = np.frombuffer(b"".join(packed), np.int32)
            id_lists = to_list_array(
                ids, [len(buffer) // ids.itemsize for buffer in packed]
            )
            if verify and not _concat_token_bytes(id_lists, tokens).equals(
                texts.cast(pa.binary())
            ):
                raise ValueError("a text's ids do not decode to that text")
            yield id_lists

    return encode_pieces(text)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into chunks. All but the last overlap the next by ``overlap_chars``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"].to_pylist()):
                starts = range(0, len(text) - overlap_chars, chunk_chars)
                chunks = [
                    text[start : start + chunk_chars + overlap_chars]
                    for start in starts
                ]
                keys = batch.select(["doc_key", "doc_id"]).take([row] * len(chunks))
                numbered = keys.append_column(
                    "chunk_no", pa.array(range(len(chunks)), pa.int64())
                )
                yield numbered.append_column("chunk", pa.array(chunks, pa.string()))

    return texts.withColumn("doc_key", document_key()).mapInArrow(
        chunk_batches, "doc_key binary, doc_id long, chunk_no long, chunk string"
    )


def _overlap_boundaries(chunk: Column, chunk_chars: int, overlap_chars: int) -> Column:
    """Return the pre-token boundaries within a chunk's ``head`` and ``tail`` overlaps.

    Boundaries after whitespace are excluded, because how whitespace splits depends on what follows
    it, and a segment must split the same way in isolation as it does within the full text.
    """

    @F.udf("struct<head: array<int>, tail: array<int>>", useArrow=True)
    def find_boundaries(text: str) -> dict[str, list[int]]:
        ends = lengths_to_offsets(
            list(map(len, regex.findall(SPLIT_PATTERN, text, concurrent=False)))
        )[1:]

        def find_in_overlap(start: int) -> list[int]:
            candidates = ends[
                (ends > start) & (ends <= start + overlap_chars - BOUNDARY_MARGIN)
            ].tolist()
            return [end - start for end in candidates if not text[end - 1].isspace()]

        return {"head": find_in_overlap(0), "tail": find_in_overlap(chunk_chars)}

    return find_boundaries(chunk)


def _build_aligned_segments(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split long texts into numbered segments aligned to the full text's pre-token boundaries."""
    chunks = (
        _split_into_chunks(texts, chunk_chars, overlap_chars)
        .groupBy("doc_key", "doc_id", "chunk_no")
        .agg(F.first("chunk").alias("chunk"), F.count("*").alias("copies"))
        .withColumn(
            "found", _overlap_boundaries(F.col("chunk"), chunk_chars, overlap_chars)
        )
    )
    doc_window = Window.partitionBy("doc_key").orderBy("chunk_no")
    head = F.col("found.head")
    tail = F.col("found.tail")
    aligned_chunks = chunks.withColumns(
        {
            "seam_before": F.array_min(
                F.array_intersect(F.lag(tail).over(doc_window), head)
            ),
            "seam_after": F.array_min(
                F.array_intersect(tail, F.lead(head).over(doc_window))
            ),
            "is_last": F.lead("chunk_no").over(doc_window).isNull(),
        }
    )
    start = F.coalesce("seam_before", F.lit(0))
    end = F.when(F.col("is_last"), F.length("chunk")).otherwise(
        chunk_chars + F.coalesce("seam_after", F.lit(0))
    )
    trimmed_text = F.substring("chunk", start + 1, end - start)
    parts = aligned_chunks.select(
        "doc_key",
        "doc_id",
        "copies",
        F.count("seam_before").over(doc_window).alias("segment_no"),
        F.struct("chunk_no", trimmed_text.alias("text")).alias("part"),
    )
    return (
        parts.repartition("doc_key", "segment_no")
        .groupBy("doc_key", "doc_id", "copies", "segment_no")
        .agg(
            F.array_join(F.sort_array(F.collect_list("part"))["text"], "").alias("text")
        )
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    verify: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without special tokens.

    A null or empty text has no ids. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input returns no rows. Chunk sizes never affect the result.

    With ``verify``, each task also decodes its output and fails if the text does not round-trip.
    This uses less memory than ``decode_to_bytes``, which needs a separate Python process.
    """
    if not BOUNDARY_MARGIN < overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must exceed {BOUNDARY_MARGIN} characters and fit in a chunk"
        )
    texts = limit_arrow_batch_size(select_id_and_text(docs))
    fits_in_chunk = F.length("text") <= chunk_chars + overlap_chars
    token_ids = encode_text(F.col("text"), vocabulary, verify).alias("token_ids")

    segments = _build_aligned_segments(
        texts.filter(~fits_in_chunk), chunk_chars, overlap_chars
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment_no", "token_ids")))
    reassembled = (
        segments.select("doc_key", "doc_id", "copies", "segment_no", token_ids)
        .groupBy("doc_key", "doc_id", "copies")
        .agg(F.flatten(sorted_segments["token_ids"]).alias("token_ids"))
    )
    long_texts = repeated(reassembled, "copies").select("doc_id", "token_ids")
    return (
        texts.filter(fits_in_chunk).select("doc_id", token_ids).unionByName(long_texts)
    )


def decode_to_bytes(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. Return null if the list is null or has an unknown id.

    A token may hold part of a character, so only a complete text is guaranteed to be valid UTF-8.
    """
    tokens = _token_table(vocabulary)

    @F.arrow_udf("binary")
    def concatenate_tokens(id_lists: pa.Array) -> pa.Array:
        return _concat_token_bytes(id_lists, tokens)

    return concatenate_tokens(token_ids)
