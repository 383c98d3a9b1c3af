"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Totals are additive, so a batch only processes its own documents and one row per group. As in change
data capture, deletes and updates carry the counts to retract, so the corpus is never rescanned.
Each batch is committed together with its batch id, which makes replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill.errors import InputError
from levymill.llm.bpe import encode_text
from levymill.llm.documents import limit_arrow_batch_size, sanitize_text
from levymill.llm.vocabulary import Vocabulary
from levymill.operators.joins import union_by_name
from levymill.sinks.versioned import VersionedTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, the ``tokenizer`` version and the measures per row.

    Null or empty text counts as a document with zero tokens. Duplicate rows and rows with null ids
    are all counted, other columns are ignored, and empty input returns no rows.
    """
    return limit_arrow_batch_size(docs).select(
        "doc_id",
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(vocabulary.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_docs"),
        F.size(encode_text(sanitize_text(), vocabulary)).cast("long").alias("n_tokens"),
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas that add these counts to the totals."""
    return counts.select(*GROUP_COLUMNS, *MEASURES)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract these counts from the totals."""
    return counts.select(
        *GROUP_COLUMNS, *[(-F.col(name)).alias(name) for name in MEASURES]
    )


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose text, source, language or tokenizer has changed."""
    return deletion_deltas(before).union(inserted(after))


class TokenRollup:
    """Token totals stored under ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        columns = [f"{name} string" for name in GROUP_COLUMNS] + [
            f"{name} long" for name in MEASURES
        ]
        self._table = VersionedTable(spark, path)
        self._table.create_if_missing(StructType.fromDDL(", ".join(columns)))

    def totals(self) -> DataFrame:
        """Return one row per group. A null source or language forms its own group."""
        return self._table.read()

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch atomically and return whether it was new. Usable with ``foreachBatch``.

        Batch ids must increase. Replays of committed batches are skipped, and a new out-of-order id
        raises ``InputError``. Groups whose totals all reach zero are dropped. If deletes arrive
        before their inserts, the group's totals are negative until the inserts arrive. An empty
        batch only records its id.
        """
        last_batch_id = self._table.latest().tag
        if last_batch_id is not None and batch_id <= int(last_batch_id):
            if not any(
                version.tag == str(batch_id) for version in self._table.history()
            ):
                raise InputError(f"batch {batch_id} comes after batch {last_batch_id}")
            return False
        totals = (
            union_by_name(self.totals(), deltas.select(*GROUP_COLUMNS, *MEASURES))
            .groupBy(*GROUP_COLUMNS)
            .agg(*[F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in MEASURES])
            .filter(F.greatest(*[F.abs(name) for name in MEASURES]) > 0)
        )
        self._table.replace(totals, tag=str(batch_id))
        return True
