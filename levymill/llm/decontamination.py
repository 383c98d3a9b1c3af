"""Detect benchmark passages in training documents, using built-in Spark functions only.

The benchmark's distinct word windows (n-grams) form a hash table that is broadcast if small enough.
Each window of each document probes it during the scan, and matches are verified on the words to
rule out hash collisions. Only the matches and one row per document are shuffled. A benchmark above
the broadcast threshold falls back to a shuffle join with the same result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An item
shorter than the window size forms a single window; an item without words has none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.llm.documents import (
    ascii_lower,
    document_key,
    select_id_and_text,
    repeated,
    unique_column_name,
    sanitize_text,
)
from levymill.operators.joins import lookup_join
from levymill.storage import materialize

WINDOW_WORDS = 10

# Every ASCII character that is neither a letter nor a digit.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Each document emits one sentinel window of this length, which never matches but retains its row.
_DOCUMENT_MARKER = 0


def _tokenize_words() -> Column:
    return F.array_remove(
        F.split(ascii_lower(sanitize_text()), f"[{_SEPARATORS}]+"), ""
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``item_window`` with its hash and the ``item_ids`` that contain it."""
    words = F.col("words")
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize_words().alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
    )
    return (
        items.filter(F.size(words) > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice(words, F.col("start"), window_words).alias("item_window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window_hash", F.xxhash64(_hash_words(F.col("item_window"))))
    )


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode each document into sliding windows of every length used by the benchmark."""
    words = F.col("words")
    start = F.col("start")
    length = F.col("length")
    last_start = F.when(length == _DOCUMENT_MARKER, 0).otherwise(F.size(words) - length)
    return (
        select_id_and_text(docs)
        .select(
            "doc_id", document_key().alias("doc_key"), _tokenize_words().alias("words")
        )
        .withColumn("hashes", _hash_words(words))
        .withColumn("length", F.explode(F.lit([_DOCUMENT_MARKER, *lengths])))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .select(
            "doc_id",
            "doc_key",
            F.size(words).cast("long").alias("n_words"),
            start,
            length,
            F.slice(words, start + 1, length).alias("window"),
            F.xxhash64(F.slice("hashes", start + 1, length)).alias("window_hash"),
        )
    )


def _hits_by_document(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    windows = materialize(benchmark_windows(benchmark, window_words))
    lengths = windows.agg(F.collect_set(F.size("item_window"))).first()[0]
    start = F.col("start")
    length = F.col("length")
    is_hit = F.col("item_ids").isNotNull()
    joined = lookup_join(
        _document_windows(docs, sorted(lengths)),
        windows,
        "window_hash",
        where=F.col("window") == F.col("item_window"),
        spread_by=["doc_key", "start"],
    )
    hit_ranges = F.collect_set(F.when(is_hit, F.sequence(start, start + length - 1)))
    doc_hits = (
        joined.filter(is_hit | (length == _DOCUMENT_MARKER))
        .groupBy("doc_key", "doc_id", "n_words")
        .agg(
            F.count_if(length == _DOCUMENT_MARKER).alias("copies"),
            F.sort_array(F.array_distinct(F.flatten(hit_ranges))).alias("hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    hit_pos = F.col("hit")
    next_pos = F.transform("hit", lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except(hit_pos, next_pos).alias("start"),
        F.array_except(next_pos, hit_pos).alias("end"),
    )
    return doc_hits.withColumns({"n_hit": F.size(hit_pos).cast("long"), "spans": spans})


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each row.

    ``n_hit`` counts the words covered by any matching window. ``spans`` are the runs of those
    words, zero-based and end-exclusive, and ``item_ids`` are sorted as strings. An item with a
    null id still matches but is not listed, and a duplicate id is listed once. A null text has no
    words. Duplicate rows and rows with null ids are preserved. An empty benchmark matches nothing.
    """
    doc_hits = repeated(_hits_by_document(docs, benchmark, window_words), "copies")
    return doc_hits.select("doc_id", "n_words", "n_hit", "item_ids", "spans")


def _with_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, spans_col: str
) -> DataFrame:
    """Add a column of contaminated spans, which is null for clean documents."""
    join_key = unique_column_name(docs, "doc_key")
    doc_hits = _hits_by_document(docs, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    spans = materialize(
        doc_hits.select(
            F.col("doc_key").alias(join_key), F.col("spans").alias(spans_col)
        )
    )
    return lookup_join(
        docs.withColumn(join_key, document_key()), spans, join_key, spread_by=[]
    ).drop(join_key)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark window. Other rows, even without text, are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    return (
        _with_spans(docs, benchmark, window_words, spans_col)
        .filter(F.isnull(spans_col))
        .drop(spans_col)
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each contaminated word and its leading separators from ``text``, keeping all rows."""
    spans_col = unique_column_name(docs, "spans")
    spans = F.col(spans_col)

    def remove_spans(pieces: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(pieces))
        clean_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(pieces, start + 1, end - start)
        )
        return F.array_join(F.flatten(clean_slices), "")

    word_pattern = F.lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]*+")
    # Pass the pieces through a lambda so the text is split once instead of once per span.
    cleaned = F.transform(
        F.array(F.regexp_extract_all(sanitize_text(), word_pattern, 0)), remove_spans
    )
    text = F.when(spans.isNull(), F.col("text")).otherwise(cleaned[0])
    return (
        _with_spans(docs, benchmark, window_words, spans_col)
        .withColumn("text", text)
        .drop(spans_col)
    )
