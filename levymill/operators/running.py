"""Global cumulative sums that avoid shuffling the table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levymill.storage import materialize


def with_cumulative_sums(
    df: DataFrame, order_by: Sequence[Column], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry of ``sums``.

    Rows are range-partitioned and summed within each partition. Only the partition subtotals go
    through a global window. The partitions are materialized first, because Spark samples the data
    to choose range boundaries, and both steps and any retries must see the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy("_range").agg(
        *[
            F.sum(F.sum(value)).over(preceding_window).alias(name)
            for name, value in sums.items()
        ]
    )
    running_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sums = {
        name: F.zeroifnull(name) + F.sum(value).over(running_window)
        for name, value in sums.items()
    }
    # Safe to broadcast: there is one offset row per shuffle partition, regardless of table size.
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(cumulative_sums)
        .drop("_range")
    )
