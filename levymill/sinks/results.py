"""Named result tables under an output folder. Each write publishes a new table version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from levymill.session import run_concurrently
from levymill.sinks.versioned import VersionedTable


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame to the table ``<folder>/<name>`` and return the stored table."""
    return VersionedTable(frame.sparkSession, f"{folder}/{name}").replace(frame)


def write_tables(folder: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write several DataFrames concurrently and return the stored tables, keyed by name."""
    spark = next(iter(frames.values())).sparkSession
    writes = [
        partial(write_table, frame, folder, name) for name, frame in frames.items()
    ]
    return dict(zip(frames, run_concurrently(spark, *writes), strict=True))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table in a job's output folder."""
    return VersionedTable(spark, f"{folder}/{name}").read()
