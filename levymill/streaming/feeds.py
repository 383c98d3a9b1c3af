"""Streaming file sources and helpers for running a stream with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from levymill import storage
from levymill.layouts import Layout
from levymill.operators.columns import conform_to_layout
from levymill.sources import import_folder
from levymill.sources.csv_files import (
    CSV_READ_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    mark_corrupt_records,
    refuse_ragged,
)

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_ARRIVAL_SCHEMA = "file_path string, received_at timestamp_ntz, byte_count long"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the layout's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(layout.schema)
        .parquet(folder)
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    header: list[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files from a folder. Every file must have the declared ``header``."""
    reader = _create_stream_reader(spark, files_per_batch).options(**CSV_READ_OPTIONS)
    string_schema = ", ".join(
        f"`{name}` string" for name in [*header, CORRUPT_RECORD_COLUMN]
    )
    return conform_to_layout(
        refuse_ragged(mark_corrupt_records(reader.schema(string_schema).csv(folder))),
        layout,
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    kind: str,
    out: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of the given kind currently under a folder as import table rows.

    Files are discovered with the same listing as a batch load. New files are appended to a manifest
    at ``<out>/arrivals``. The stream reads that manifest, so call this again before each run.
    """
    manifest_path = f"{out}/arrivals"
    manifest_reader = spark.read.schema(_ARRIVAL_SCHEMA)
    with storage.working_tables():
        new_files = import_folder.filter_files_by_kind(
            import_folder.list_files(spark, folder), kind
        )
        if storage.exists(spark, manifest_path):
            new_files = storage.materialize(
                new_files.join(
                    manifest_reader.parquet(manifest_path), "file_path", "left_anti"
                )
            )
        if not (storage.exists(spark, manifest_path) and new_files.isEmpty()):
            writer = new_files.orderBy("received_at", "file_path").write
            writer.option("maxRecordsPerFile", files_per_batch or 0).parquet(
                manifest_path, mode="append"
            )
    manifest_stream = (
        _create_stream_reader(spark, files_per_batch and 1)
        .schema(_ARRIVAL_SCHEMA)
        .parquet(manifest_path)
    )
    return import_folder.with_file_contents(
        manifest_stream, folder, spark.sparkContext.defaultParallelism
    )


def run_available_now(writer: DataStreamWriter, out: str) -> None:
    """Run a stream until all available data is processed, checkpointing under ``out``."""
    writer = writer.option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream: DataFrame, out: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data, calling ``process_batch`` with each micro-batch and its ID.

    After a restart, the last batch may be replayed with the same ID. Each batch's working tables
    are released when it finishes.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with storage.working_tables():
            process_batch(batch_df, batch_id)

    run_available_now(stream.writeStream.foreachBatch(process_with_cleanup), out)


def batch_tag(batch_id: int) -> str:
    """Return the tag for a batch's commits, used to detect replays."""
    return f"batch {batch_id}"
