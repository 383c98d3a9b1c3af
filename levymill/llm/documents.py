"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.storage import estimate_source_bytes

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 1024 * 1024

# A table of this size is often a single Parquet row group, which cannot be split across tasks.
_SMALL_TABLE_BYTES = 24 * 1024 * 1024
_MIN_TASK_BYTES = 256 * 1024


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return F.unhex(F.sha2(text, 256))


def document_key() -> Column:
    """Return a hash key that two rows share only if they have the same ``doc_id`` and text."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat(doc_id, F.lit(":"), sanitize_text()))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes and return ``df`` unchanged.

    Spark's default batch size suits narrow rows, and the arrays that tasks derive from a text are
    many times larger than the text. An explicitly configured batch size is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return df


def repartition_if_small(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a small stored table across the cores. Return any other input unchanged."""
    n_bytes = estimate_source_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions, *cols)
        if n_partitions > 1 and n_bytes <= _SMALL_TABLE_BYTES
        else df
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, the sanitized ``text``, and any extra columns."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_text().alias("text"), *extra_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col))).drop(
        count_col
    )
