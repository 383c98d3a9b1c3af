"""Read the import folder as a DataFrame of ``file_path``, ``received_at`` and ``file_bytes``."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from levymill import storage
from levymill.errors import InputError
from levymill.functions.labels import first_matching_label
from levymill.operators.joins import union_by_name
from levymill.sources import file_tree

cloudpickle.register_pickle_by_value(file_tree)

ORDER_FILE = "orders"
DEVICE_EXPORT_FILE = "device_export"
POLICY_FILE = "policy"
CALCULATOR_FILE = "calculator"
OTHER_FILE = "other"

# File name prefix for each file kind.
FILENAME_PREFIXES = {
    ORDER_FILE: "Order details_",
    DEVICE_EXPORT_FILE: "Device Sales Ranking Details_",
    POLICY_FILE: "Tax_Class_",
    CALCULATOR_FILE: "Calculator_",
}

_BYTES_PER_TASK = 64 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 1024


def file_kind() -> Column:
    """Classify the file at ``file_path`` by its file name prefix."""
    file_name = F.substring_index("file_path", "/", -1)
    conditions = {
        kind: file_name.startswith(prefix) for kind, prefix in FILENAME_PREFIXES.items()
    }
    return first_matching_label(conditions, otherwise=OTHER_FILE)


def filter_files_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind, regardless of extension."""
    return files.filter(
        F.substring_index("file_path", "/", -1).startswith(FILENAME_PREFIXES[kind])
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List the ``file_path``, ``received_at`` and ``byte_count`` of every file under a folder.

    Includes empty files and names that start with "_" or ".". Listing runs on the executors: each
    task traverses a bounded number of folders, and the rest are repartitioned for the next pass.
    The result is materialized, so it does not change as files arrive. Raises ``InputError`` if the
    folder is missing.
    """
    if not storage.exists(spark, folder):
        raise InputError(f"missing folder: {folder}")
    max_subfolders = file_tree.FOLDERS_PER_TASK if recursive else 0
    list_folders = partial(
        file_tree.list_folders, storage.qualified_uri(spark, folder), max_subfolders
    )
    pending_folders = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path")
    )
    listings = []
    while True:
        entries = pending_folders.mapInArrow(list_folders, file_tree.ENTRY_SCHEMA)
        observation = Observation()
        listings.append(
            storage.materialize(
                entries.observe(observation, F.count_if("is_folder").alias("left"))
            )
        )
        if not (recursive and observation.get["left"]):
            return (
                union_by_name(*listings).filter(~F.col("is_folder")).drop("is_folder")
            )
        num_partitions = min(
            observation.get["left"], spark.sparkContext.defaultParallelism
        )
        pending_folders = (
            listings[-1].filter("is_folder").repartition(num_partitions, "file_path")
        )


def with_file_contents(
    listing: DataFrame, folder: str, num_partitions: int
) -> DataFrame:
    """Add ``file_bytes`` to a batch or streaming file listing, using ``num_partitions`` tasks."""
    fetch = partial(
        file_tree.fetch_files, storage.qualified_uri(listing.sparkSession, folder)
    )
    repartitioned_df = listing.select("file_path", "received_at").repartition(
        num_partitions, "file_path"
    )
    return repartitioned_df.mapInArrow(
        fetch, "file_path string, received_at timestamp_ntz, file_bytes binary"
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read files selected from ``list_files``, scaling parallelism to their count and size."""
    file_count, cost_bytes = listing.agg(
        F.count("*"), F.sum(F.col("byte_count") + _OPEN_COST_BYTES)
    ).first()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return with_file_contents(
        listing,
        folder,
        max(min(file_count, parallelism), (cost_bytes or 0) // _BYTES_PER_TASK, 1),
    )


def read_import_folder(
    spark: SparkSession, folder: str, kind: str | None = None
) -> DataFrame:
    """Read the files under a folder. If ``kind`` is given, only files of that kind are opened."""
    listing = list_files(spark, folder)
    return read_listed_files(
        filter_files_by_kind(listing, kind) if kind else listing, folder
    )
