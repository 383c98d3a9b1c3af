"""Repartitioning to use all cores when an input has too few partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from levymill.storage import estimate_source_bytes

# Below this on-disk input size, a task's startup overhead exceeds its run time.
MIN_PARTITION_BYTES = 256 * 1024
# The task count must grow by at least this factor to justify the shuffle.
MIN_PARALLELISM_GAIN = 4


def repartition_for_parallelism(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition a scan that would leave most cores idle, such as a single large CSV.

    An input with enough files or splits, as any large input has, is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, estimate_source_bytes(df) // MIN_PARTITION_BYTES)
    if (
        num_partitions < MIN_PARALLELISM_GAIN
        or num_partitions < MIN_PARALLELISM_GAIN * df.rdd.getNumPartitions()
    ):
        return df
    return df.repartition(
        num_partitions, *[name for name in partition_columns if name in df.columns]
    )
