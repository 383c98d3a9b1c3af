"""Score texts with a corpus-wide n-gram model, evaluated as a weighted backoff automaton.

N-grams are not pruned, so the model grows with the corpus and always stays distributed:

1. Texts are hash-partitioned into blocks of bounded size, and each counts its distinct n-grams.
2. ``key_totals`` returns the corpus-wide counts of those n-grams to each block.
3. Each block builds the states and arcs reachable from its texts, and traverses them.

Block ids and keys are content hashes, so a retried task produces the same requests.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.llm import key_totals
from levymill.llm.backoff import BackoffAutomaton, build_block_ngrams
from levymill.llm.documents import select_id_and_text, limit_arrow_batch_size
from levymill.llm.words import lengths_to_offsets, split_words, sum_segments

ORDER = 3
BLOCK_TOKENS = 1_250_000
MIN_KEY_BITS = 52
SPARE_KEY_BITS = 20
MAX_FAN_IN = 2048

_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""


def _corpus_totals(texts: DataFrame) -> tuple[int, int, int]:
    """Return the counts of all tokens, training tokens and distinct training tokens."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            is_train = ~batch["held_out"].to_numpy(False)
            n_tokens = np.diff(words.offsets) + 1
            in_vocab = (
                np.bincount(words.codes, is_train[words.owners()], len(words.distinct))
                > 0
            )
            sums = {"all": [n_tokens.sum()], "train": [n_tokens @ is_train]}
            yield pa.record_batch(
                {**sums, "words": [words.hashes()[in_vocab].view(np.int64)]}
            )

    stats = limit_arrow_batch_size(texts).mapInArrow(
        summarise, "all long, train long, words array<long>"
    )
    # A null word represents the end token. Batch sums are read only from that row, so count once.
    words = stats.withColumn(
        "word", F.explode(F.array_append("words", F.lit(None).cast("long")))
    )
    sums = [
        F.zeroifnull(F.sum(F.when(F.isnull("word"), F.col(c))))
        for c in ("all", "train")
    ]
    n_tokens, train_tokens, n_words = words.agg(*sums, F.count_distinct("word")).first()
    return n_tokens, train_tokens, n_words + bool(train_tokens)


def choose_key_bits(n_tokens: int) -> int:
    """Choose a key width that limits hash collisions to about one n-gram in a million.

    The bound holds up to 2 ** 44 tokens, where the keys reach 64 bits.
    """
    return min(max(n_tokens.bit_length() + SPARE_KEY_BITS, MIN_KEY_BITS), 64)


def _compress_text(column: str) -> Column:
    """Lower-case the ASCII letters of a text column and compress it with Zstandard.

    This adds entropy coding, which Spark's default shuffle codec does not apply.
    """

    @F.arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        raw_bytes = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, raw_bytes), pa.binary()
        )

    return compress_texts(column)


def _decompress_texts(block: pa.Table) -> pa.Array:
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    return pa.array(texts, pa.string())


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    block_tokens: int = BLOCK_TOKENS,
    ngram_key_bits: int | None = None,
    most_fan: int = MAX_FAN_IN,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``held_out`` is not true.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. Each
    output row has ``doc_id``, ``held_out``, ``n_tokens``, the number of tokens seen in training
    (``n_known``), the corpus-wide ``train_tokens``, and two log10 probabilities: ``score`` from the
    full model and ``base_score`` from the root (unigram) state only.

    A null or empty text has only the end token. Duplicate rows and rows with null ids are trained
    on and scored like any other. Other columns are ignored and empty input returns no rows. Without
    training data every token maps to the single unknown word, so all scores are 0.

    Words have 64-bit keys. A longer n-gram collides with another, sharing its count, with
    probability distinct n-grams / 2 ** ``ngram_key_bits``; each extra bit, up to 64, adds 3% to the
    shuffle size. By default the key width grows with the corpus. ``block_tokens`` and ``most_fan``
    (the maximum fan-in) only affect performance.
    """
    if order < 1 or most_fan < 2 or ngram_key_bits not in (None, *range(32, 65)):
        raise ValueError(
            "the order must be positive, the fan above 1, and keys of 32 to 64 bits"
        )
    texts = select_id_and_text(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    n_tokens, train_tokens, vocab_size = _corpus_totals(texts)
    n_blocks = max(
        ceil(n_tokens / block_tokens), docs.sparkSession.sparkContext.defaultParallelism
    )
    fan_in = key_totals.balanced_fan_in(n_blocks, most_fan)
    key_bits = ngram_key_bits or choose_key_bits(n_tokens)

    def build_block_requests(block: pa.Table) -> pa.Table:
        orders, offsets = build_block_ngrams(_decompress_texts(block), order, key_bits)
        is_train = np.append(
            False, np.repeat(~block["held_out"].to_numpy(), np.diff(offsets))
        )
        block_id, requests = block["block"][0].as_py(), []
        for level, (keys, bits, ending_at) in enumerate(orders):
            counts = np.bincount(
                ending_at[is_train & (ending_at >= 0)], minlength=len(keys)
            )
            requests.append(
                key_totals.build_requests(block_id, level, bits, keys, counts, fan_in)
            )
        return pa.concat_tables(requests)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        orders, offsets = build_block_ngrams(_decompress_texts(block), order, key_bits)
        split_points = lengths_to_offsets([len(ngrams.keys) for ngrams in orders])[1:-1]
        counts = np.split(key_totals.decode_totals(responses), split_points)
        unigram_probs = (counts[0] + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        word_indices = orders[0].ending_at[1:]
        columns = {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": sum_segments(np.sign(counts[0])[word_indices], offsets),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": sum_segments(np.log10(unigram_probs)[word_indices], offsets),
            "score": sum_segments(
                BackoffAutomaton(orders, counts, unigram_probs).walk(), offsets
            ),
        }
        return pa.table(columns)

    bucketed = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks))
    blocks = (
        bucketed.withColumn("text", _compress_text("text"))
        .repartition("block")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(build_block_requests, key_totals.REQUEST_SCHEMA)
    responses = key_totals.compute_responses(
        requests, n_blocks, fan_in, n_shards=fan_in
    )
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
