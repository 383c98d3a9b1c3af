"""Tests for the corpus pipeline. The email address is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from levymill.llm.bpe import decode_to_bytes
from levymill.storage import glob, materialize, shared_folder
from tests.llm.corpus import make_documents, random_words
from tests.support.frames import collect_multiset, collect_by_key, make_df

QUESTION, ORIGINAL, LONG = (
    " ".join(random_words(seed, n)) for seed, n in enumerate((15, 200, 20_000))
)
ROWS = [
    (1, ORIGINAL, "en", "web"),
    (1, ORIGINAL, "en", "web"),
    (2, f"{ORIGINAL} again", None, None),
    (3, f"It asks: {QUESTION}?", "en", "web"),
    (4, "Mail jo@example.org today", "en", None),
    (5, "12 345 !!!", "en", "web"),
    (6, None, "en", "web"),
    (7, "", None, "web"),
    (None, LONG, "en", "web"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id long, text string", (1, QUESTION))
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_is_applied_and_schema_is_preserved_between_stages(
    spark, folder, vocabulary
):
    docs_df, doc_ids_by_stage = make_documents(spark, ROWS), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        doc_ids_by_stage[name] = sorted(
            (row[0] for row in collect_multiset(docs_df, "doc_id").elements()), key=str
        )
    assert doc_ids_by_stage == {
        "language_id": [1, 1, 2, 3, 4, None],
        "near_dedup": [1, 3, 4, None],
        "decontamination": [1, 4, None],
        "pii": [1, 4, None],
        "bpe": [1, 4, None],
    }
    decoded_df = docs_df.withColumn(
        "text", decode_to_bytes(F.col("token_ids"), vocabulary).cast("string")
    )
    assert collect_by_key(decoded_df, "doc_id", "text") == {
        1: ORIGINAL,
        4: "Mail [EMAIL] today",
        None: LONG,
    }


def test_run_writes_stage_outputs_and_cleans_up_temp_tables(spark, folder):
    make_documents(spark, ROWS).write.parquet(f"{folder}/documents.parquet")
    paths_before = glob(spark, f"{shared_folder(spark)}/*")
    result = corpus_pipeline.run(spark, folder, out=f"{folder}/out")
    assert glob(spark, f"{shared_folder(spark)}/*") == paths_before
    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert [df.count() for df in stage_dfs] == [6, 4, 3, 3, 3]
    assert collect_multiset(result) == collect_multiset(stage_dfs[-1])


def test_empty_input_produces_empty_output(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "token_ids", "n_tokens"]
    assert result.isEmpty()
