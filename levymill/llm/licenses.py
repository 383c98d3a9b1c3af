"""Detect licence notices using conditional compression.

Text around cue words such as "license" is split into blocks. Each block is compressed once on its
own, and once with each template as a raw Zstandard dictionary. A template that occurs in the block
reduces its compressed size, even if the wording differs slightly, so templates are ranked by bytes
saved. The candidates are then verified with a word-level diff. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levymill.llm.documents import (
    document_key,
    select_id_and_text,
    limit_arrow_batch_size,
)
from levymill.llm.license_templates import CUE_PATTERN, SIGNIFICANT_WORDS, TEMPLATES

BLOCK_CHARS = 4096
# A candidate template must save at least this fraction of the bytes it saves on its own text.
MIN_COMPRESSION_GAIN = 0.2
MIN_SIMILARITY = 0.8

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_NOTICES_SCHEMA = """array<struct<
    license: string, start: long, end: long, saved_bytes: int, similarity: double,
    differences: array<struct<expected: string, found: string>>
>>"""


def _normalize_words(text: str) -> list[str]:
    """Split text into lower-case words, dropping punctuation and mapping "licence" to "license"."""
    return [word.lower().replace("licence", "license") for word in _WORD.findall(text)]


def _find_cue_regions(text: str, margin: int) -> list[list[int]]:
    regions = []
    for cue in re.finditer(CUE_PATTERN, text):
        if not regions or cue.start() - margin > regions[-1][1]:
            regions.append([max(cue.start() - margin, 0), 0])
        regions[-1][1] = min(cue.end() + margin, len(text))
    return regions


def _candidate_blocks(docs: DataFrame, margin: int) -> DataFrame:
    """Split the text within ``margin`` characters of a cue into blocks of bounded size.

    A block owns the notices that start in ``[own_from, own_to)`` and extends ``margin`` characters
    further on both sides, so a notice that crosses a boundary is matched in full and exactly once.
    """
    ddl = "doc_id long, doc_key binary, offset long, own_from long, own_to long, block string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def split_doc(doc: dict) -> Iterator[dict]:
        for start, end in _find_cue_regions(doc["text"], margin):
            for own_from in range(start, end, BLOCK_CHARS):
                offset = max(own_from - margin, start)
                own_to = own_from + BLOCK_CHARS
                block = doc["text"][offset : min(own_to + margin, end)]
                values = (
                    doc["doc_id"],
                    doc["doc_key"],
                    offset,
                    own_from,
                    own_to,
                    block,
                )
                yield dict(zip(schema.names, values, strict=True))

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.filter(
                pc.match_substring_regex(batch["text"], CUE_PATTERN)
            ).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [b for doc in hits for b in split_doc(doc)], schema
            )

    texts = select_id_and_text(docs, document_key().alias("doc_key"))
    return limit_arrow_batch_size(texts).mapInArrow(extract_blocks, ddl)


class _CompressionScorer:
    """Measures the bytes saved by using each template as the compression dictionary.

    A short notice saves only a few bytes. The lazy strategy can lose them in entropy coding noise,
    while the fast strategy, which does not entropy-code literals, can skip over the match. Both are
    run and the larger saving is used.
    """

    def __init__(self, templates: Sequence[bytes]):
        base_params = {
            "window_log": 16,
            "hash_log": 14,
            "chain_log": 12,
            "search_log": 3,
        }
        strategy_params = [
            {"strategy": zstandard.STRATEGY_LAZY, "min_match": 5},
            {"strategy": zstandard.STRATEGY_FAST, "min_match": 4, "target_length": 1},
        ]
        # The first dictionary is a baseline that matches nothing, to isolate the template's effect.
        self._compressors = [
            [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(
                        words, zstandard.DICT_TYPE_RAWCONTENT
                    ),
                    compression_params=zstandard.ZstdCompressionParameters(
                        **base_params, **params
                    ),
                )
                for words in (bytes(8), *templates)
            ]
            for params in strategy_params
        ]

    def on(self, content: bytes) -> list[int]:
        sizes = np.array(
            [[len(c.compress(content)) for c in group] for group in self._compressors]
        )
        return (sizes[:, :1] - sizes[:, 1:]).max(axis=0).tolist()


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _rank_templates(block: Column, template_words: Sequence[list[str]]) -> Column:
    """Return the templates that meet the minimum compression gain, by descending ``saved_bytes``."""
    templates = list(map(_encode_words, template_words))

    @F.arrow_udf("array<struct<saved_bytes: int, template: int>>")
    def rank_templates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _CompressionScorer(templates)
        thresholds = [
            MIN_COMPRESSION_GAIN * scorer.on(t)[i] for i, t in enumerate(templates)
        ]

        def rank_for_block(text: str) -> list[tuple[int, int]]:
            gains = enumerate(scorer.on(_encode_words(_normalize_words(text))))
            return sorted(
                ((gain, i) for i, gain in gains if gain >= thresholds[i]), reverse=True
            )

        result_type = pa.list_(
            pa.struct({"saved_bytes": pa.int32(), "template": pa.int32()})
        )
        for blocks in batches:
            yield pa.array(map(rank_for_block, blocks.to_pylist()), result_type)

    return rank_templates(block)


def _is_ignorable_difference(expected: list[str], found: list[str]) -> bool:
    changes_number = any(word[0].isdigit() for word in expected)
    return SIGNIFICANT_WORDS.isdisjoint(expected + found) and not changes_number


def _find_template_matches(template: list[str], words: list[str]) -> Iterator[dict]:
    """Yield the word ranges that match the template with only ignorable differences."""
    padding = len(template) // 4 + 2
    is_template_word = set(template).__contains__
    positions = {
        bigram: i for i, bigram in enumerate(zip(template, template[1:], strict=False))
    }
    bigrams = enumerate(zip(words, words[1:], strict=False))
    for anchor in sorted(
        {i - positions[bigram] for i, bigram in bigrams if bigram in positions}
    ):
        window_start = max(anchor - padding, 0)
        window = words[window_start : anchor + len(template) + padding]
        if sum(map(is_template_word, window)) < MIN_SIMILARITY * len(template):
            continue
        opcodes = SequenceMatcher(None, template, window, autojunk=False).get_opcodes()
        equal = [op for op in opcodes if op[0] == "equal"]
        start, end, n_matched = (
            equal[0][3],
            equal[-1][4],
            sum(op[2] - op[1] for op in equal),
        )
        changes = [
            (template[i1:i2], window[max(j1, start) : min(j2, end)])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        ignorable = all(
            _is_ignorable_difference(expected, found) for expected, found in changes
        )
        max_length = max(len(template), end - start)
        if ignorable and n_matched >= MIN_SIMILARITY * max_length:
            differences = [
                (" ".join(old), " ".join(new)) for old, new in changes if old or new
            ]
            yield {
                "words": range(window_start + start, window_start + end),
                "merit": 2 * n_matched - max_length,
                "similarity": n_matched / max_length,
                "differences": differences,
            }


def _verify_notices(
    block: Column, candidates: Column, templates: Sequence[tuple[str, str]]
) -> Column:
    """Return the verified notices in a block, keeping the best match where matches overlap."""
    template_words = [_normalize_words(template_text) for _, template_text in templates]

    @F.udf(_NOTICES_SCHEMA, useArrow=True)
    def verify_candidates(text: str, ranked: list) -> list[tuple]:
        words = _normalize_words(text)
        spans = [word.span() for word in _WORD.finditer(text)]
        matches = [
            (occurrence, templates[template_index][0], saved_bytes)
            for saved_bytes, template_index in ranked
            for occurrence in _find_template_matches(
                template_words[template_index], words
            )
        ]
        notices, covered = [], set()
        for match, name, saved_bytes in sorted(
            matches, key=lambda entry: -entry[0]["merit"]
        ):
            if covered.isdisjoint(match["words"]):
                covered.update(match["words"])
                start = spans[match["words"][0]][0]
                end = spans[match["words"][-1]][1]
                evidence = (saved_bytes, match["similarity"], match["differences"])
                notices.append((name, start, end, *evidence))
        return notices

    return verify_candidates(block, candidates)


def find_license_notices(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return one row per notice with ``doc_id``, ``license``, ``start``, ``end`` and evidence.

    Offsets are in code points. The evidence columns are ``saved_bytes``, the fraction of matching
    words (``similarity``) and the exact ``differences``, which are empty for the standard wording.
    Matches that change a name, a version or a negation are rejected. Ties between templates go to
    the one that saves more bytes. Null or empty texts, texts without notices and empty input return
    no rows. Duplicate rows produce duplicate notices, ``doc_key`` distinguishes texts with the same
    or a null id, and other columns are ignored.
    """
    for name, text in templates:
        if not re.search(CUE_PATTERN, text) or len(_normalize_words(text)) < 2:
            raise ValueError(
                f"the template for {name} needs two words and a cue such as 'license'"
            )
    margin = max(len(text) for _, text in templates) * 3 // 2
    block, offset = F.col("block"), F.col("offset")
    candidates = _rank_templates(
        block, [_normalize_words(text) for _, text in templates]
    )
    return (
        _candidate_blocks(docs, margin)
        .select("*", F.inline(_verify_notices(block, candidates, templates)))
        .withColumns({"start": offset + F.col("start"), "end": offset + F.col("end")})
        .where(
            (F.col("start") >= F.col("own_from")) & (F.col("start") < F.col("own_to"))
        )
        .drop("offset", "own_from", "own_to", "block")
    )
