"""Named corpus queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Each query runs an operator with its default settings over a whole table. Large outputs such as
token ids are reduced to digests so that two runs are cheap to compare.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    licenses,
    pii,
)
from levymill.llm.documents import document_key, in_fold, repartition_if_small
from levymill.llm.near_duplicates import near_duplicate_groups
from levymill.llm.pii_examples import generate_synthetic_annotations
from levymill.llm.vocabulary import BYTE_BPE, MULTILINGUAL_BYTE_BPE, read_vocabulary

# DuckDB reference implementations of two queries. Tests compare the Spark results against them.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS passage
    FROM split WHERE doc_id IS NULL AND len(words) > 0),
document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM split, (SELECT DISTINCT size FROM item_windows) WHERE doc_id IS NOT NULL),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id, n_words
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which includes ``doc_id`` and ``text``."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of test items, which includes ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _ids_sha256(token_ids: Column) -> Column:
    @F.arrow_udf("string")
    def digest_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        bounds = zip(offsets, offsets[1:], strict=False)
        return pa.array(
            [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds]
        )

    return digest_ids(token_ids)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(spark, BYTE_BPE)
    ids = F.col("token_ids")
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        _ids_sha256(ids).alias("ids_sha256"),
        F.sha2(bpe.decode_to_bytes(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    vocabulary = read_vocabulary(spark, MULTILINGUAL_BYTE_BPE)
    model = language_id.fit_language_id(docs.filter(~held_out), vocabulary)
    predicted = language_id.predict_language(docs, model)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "familiar"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and its notices as ``license:start:end``."""
    docs = read_documents(spark, data_dir)
    notices = F.col("notices")
    notice = F.struct(
        "start", "end", "license", (F.size("differences") > 0).alias("reworded")
    )
    matches = licenses.find_license_notices(docs)
    doc_notices = matches.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(notice)).alias("notices")
    )
    return (
        docs.select("doc_id", document_key().alias("doc_key"))
        .join(doc_notices, "doc_key", "left")
        .withColumn("notices", F.coalesce(notices, F.array()))
        .select(
            "doc_id",
            F.size(notices).cast("long").alias("n_notices"),
            F.size(F.array_remove(notices["reworded"], False))
            .cast("long")
            .alias("n_reworded"),
            F.array_join(F.sort_array(F.array_distinct(notices["license"])), ",").alias(
                "licenses"
            ),
            _format_spans(notices, "license").alias("notices"),
        )
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    entries = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(entries, ",")


def summarize_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as ``kind:start:end``, plus counts and a digest of base spans."""
    model = pii.fit_pii_model(generate_synthetic_annotations(spark))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.find_pii(read_documents(spark, data_dir), model).select(
        "doc_id",
        *[
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(_format_spans(base_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log-probability, training without the 20% ``held_out`` fold."""
    return language_model.score_documents(
        read_documents(spark, data_dir), in_fold(5, 1)
    )
