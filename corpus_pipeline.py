"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage,
which is written to Parquet in between. All stages but the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill.llm import bpe, decontamination, language_id, near_duplicates, pii
from levymill.llm.pii_examples import generate_synthetic_annotations
from levymill.llm.queries import read_benchmark, read_documents
from levymill.llm.vocabulary import BYTE_BPE, MULTILINGUAL_BYTE_BPE, read_vocabulary
from levymill.storage import create_scratch_folder, working_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the labelled languages.

    Drops texts that are null, empty, have no letters or are mostly out of vocabulary. A null
    ``lang`` only excludes the row from training.
    """
    model = language_id.fit_language_id(
        docs, read_vocabulary(spark, MULTILINGUAL_BYTE_BPE)
    )
    return language_id.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII are unchanged."""
    model = pii.fit_pii_model(generate_synthetic_annotations(spark))
    return pii.redact_pii(
        docs, model, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` and ``n_tokens`` per row. Fails if any text does not round-trip."""
    encoded = bpe.encode(docs, read_vocabulary(spark, BYTE_BPE), verify=True)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to ``<out>/<stage name>``, which must not exist yet. Without ``out``, outputs
    are kept in the shared scratch folder until the application ends. A stage's working tables are
    released as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = out or create_scratch_folder(spark, "pipeline")
    for name, stage in PIPELINE_STAGES:
        with working_tables():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
