"""Helpers for accessing Spark's configured file system and materializing DataFrames."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from levymill.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for three years of monthly partitions plus some outlier dates.
DEFAULT_MAX_FILE_WRITERS = 48
# Each open file buffers one row group. This is about half a million taxed lines.
ROW_GROUP_BYTES = 8 * 1024 * 1024

# The scratch folder of each materialized DataFrame. ``release`` only ever deletes these folders.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")
# Session config is shared across threads, so one write must not reset it during another.
_file_writers_lock = Lock()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path, as Spark reports it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, never overwriting an existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def estimate_source_bytes(frame: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's sources. Unknown sizes count as very large."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="levymill-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted on application exit."""
    path = f"{shared_folder(spark)}/levymill-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def write_partitioned(
    frame: DataFrame, path: str, partition_col: str, **options: str
) -> None:
    """Write Parquet partitioned by a low-cardinality column, without sorting the rows.

    By default, each task buffers all its rows to sort them by the partition column. Here it keeps
    one writer open per partition value and sorts the remaining rows only if it reaches the
    concurrent writer limit. A limit already set on the session is respected; otherwise a default
    is set for the duration of the write.
    """
    conf = frame.sparkSession.conf
    writer = frame.write.option("parquet.block.size", ROW_GROUP_BYTES).options(
        **options
    )
    with _file_writers_lock:
        configured_limit = conf.get(MAX_FILE_WRITERS_KEY, None)
        conf.set(MAX_FILE_WRITERS_KEY, configured_limit or DEFAULT_MAX_FILE_WRITERS)
        try:
            writer.parquet(path, partitionBy=partition_col)
        finally:
            if configured_limit is None:
                conf.unset(MAX_FILE_WRITERS_KEY)


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates its lineage, survives executor loss, and replaces Spark's size estimate with the
    actual size, which downstream joins use to decide whether to broadcast it. Downstream filters
    on ``partition_by``, a low-cardinality column, benefit from partition pruning.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "step")
    if partition_by:
        write_partitioned(frame, f"{folder}/rows", partition_by)
    else:
        frame.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(frame.schema).parquet(f"{folder}/rows")
    _scratch_folders[materialized_df] = folder
    _working_tables.get([]).append(materialized_df)
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. It must not be read afterwards."""
    if folder := _scratch_folders.pop(materialized_df, None):
        file_system, hadoop_path = _resolve_hadoop_path(
            materialized_df.sparkSession, folder
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def working_tables() -> Iterator[None]:
    """On exit, release every DataFrame that was materialized inside the block."""
    token = _working_tables.set(materialized_dfs := [])
    try:
        yield
    finally:
        _working_tables.reset(token)
        for df in materialized_dfs:
            release(df)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
