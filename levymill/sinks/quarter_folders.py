"""Results partitioned by quarter, as ``<path>/archive_folder=2025_Q4/content=<name>/``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill import storage
from levymill.functions import ColumnOrName
from levymill.functions.periods import UNDATED_PERIOD

QUARTER_PARTITION_COLUMN = "archive_folder"


def quarter_folder(quarter: ColumnOrName) -> Column:
    """Build the ``archive_folder`` column from a quarter label, mapping null to ``undated``."""
    return F.coalesce(quarter, F.lit(UNDATED_PERIOD)).alias(QUARTER_PARTITION_COLUMN)


def write_by_quarter(
    df: DataFrame, path: str, content: str, per: Sequence[str] = ()
) -> None:
    """Write a DataFrame partitioned by ``archive_folder``, ``content`` and the ``per`` columns.

    Uses dynamic partition overwrite, so only the partitions present in ``df`` are replaced.
    """
    (
        df.withColumn("content", F.lit(content))
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy(QUARTER_PARTITION_COLUMN, "content", *per)
        .parquet(path, mode="overwrite")
    )


def write_empty_quarter(
    template_df: DataFrame, path: str, content: str, quarter: str
) -> None:
    """Overwrite a quarter's ``content`` with an empty table using the schema of ``template_df``."""
    empty_df = template_df.drop(QUARTER_PARTITION_COLUMN).limit(0)
    empty_df.write.parquet(
        f"{path}/{QUARTER_PARTITION_COLUMN}={quarter}/content={content}",
        mode="overwrite",
    )


def read_quarters(
    spark: SparkSession, path: str, content: str, schema: StructType
) -> DataFrame:
    """Read every quarter's ``content`` partition, or return an empty DataFrame if none exist."""
    partition_paths = storage.glob(
        spark, f"{path}/{QUARTER_PARTITION_COLUMN}=*/content={content}"
    )
    if not partition_paths:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(schema.names)
    )
