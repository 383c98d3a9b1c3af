"""Deduplicate order files by content, regardless of file name, before they enter the tax run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.sinks.running_totals import RunningTotals
from levymill.sinks.versioned import VersionedTable
from levymill.sources.import_folder import ORDER_FILE, filter_files_by_kind
from levymill.storage import materialize
from levymill.streaming.feeds import batch_tag, for_each_batch


def _hash_files(files: DataFrame) -> DataFrame:
    return files.select(
        F.sha2("file_bytes", 256).alias("content_hash"),
        F.length("file_bytes").cast("long").alias("byte_count"),
        "file_path",
        "received_at",
    )


def _to_partial_aggregates(file_hashes: DataFrame) -> DataFrame:
    earliest = F.struct("received_at", "file_path").alias("earliest")
    return file_hashes.select(
        "content_hash", "byte_count", earliest, F.lit(1).alias("files")
    )


class FileDeduplicator:
    """Maintains a file stream's ``admitted``, ``held_back`` and ``register`` tables under ``out``.

    The register stores the deduplication state, so duplicates are detected however late they
    arrive. Only hashes are shuffled, never file contents.
    """

    def __init__(self, files: DataFrame, out: str):
        file_hashes = _hash_files(files)
        self._admitted = VersionedTable(files.sparkSession, f"{out}/admitted")
        self._held_back = VersionedTable(files.sparkSession, f"{out}/held_back")
        self._admitted.create_if_missing(file_hashes.schema)
        self._held_back.create_if_missing(file_hashes.schema)
        self.register = RunningTotals(
            f"{out}/register",
            _to_partial_aggregates(file_hashes),
            {"earliest": "min", "files": "tally"},
            shown_as="""
                SELECT content_hash, byte_count, earliest.file_path AS first_path,
                       earliest.received_at AS first_received_at, files - 1 AS copy_count
                FROM totals
            """,
        )

    def sort_out(
        self,
        batch: DataFrame,
        tag: str,
        on_new_files: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Deduplicate a batch, passing new files' metadata to ``on_new_files`` before committing."""
        if self.register.is_at(tag):
            return
        file_hashes = materialize(_hash_files(batch))
        batch_aggregates = materialize(
            self.register.added(_to_partial_aggregates(file_hashes))
        )
        first_occurrences = self.register.unknown(batch_aggregates).select(
            "*", "earliest.*"
        )
        new_files = materialize(first_occurrences.select(*file_hashes.columns))
        if on_new_files:
            on_new_files(new_files)
        self._held_back.append(file_hashes.exceptAll(new_files), tag)
        self._admitted.append(new_files, tag)
        # Update the state last, so a batch replayed after a failure is deduplicated the same way.
        self.register.add(batch_aggregates, tag)


def deduplicate_file_stream(files: DataFrame, out: str) -> DataFrame:
    """Split incoming order files into new files and duplicates, and return the register.

    The register has one row per content hash, with its earliest file and its duplicate count.
    """
    order_files = filter_files_by_kind(files, ORDER_FILE)
    deduplicator = FileDeduplicator(files, out)
    for_each_batch(
        order_files,
        out,
        lambda batch, batch_id: deduplicator.sort_out(batch, batch_tag(batch_id)),
    )
    return deduplicator.register.read()
