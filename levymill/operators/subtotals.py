"""Single-pass aggregation at multiple named levels using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.labels import first_matching_label


def compute_subtotals(
    df: DataFrame,
    level_column: str,
    levels: Mapping[str, Sequence[str]],
    aggregations: Sequence[Column],
) -> DataFrame:
    """Aggregate by each level's grouping keys.

    The level name is written to ``level_column`` to distinguish subtotals from null keys. A level
    without keys is the grand total. Unlike with a plain ``rollup``, it is returned even when ``df``
    is empty: an all-null placeholder row is added, so ``aggregations`` must ignore that row, as
    ``sum`` does.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )

    def get_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    level_name = first_matching_label(
        {
            name: F.grouping_id() == get_grouping_id(level_keys)
            for name, level_keys in levels.items()
        }
    )
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_real")
    )
    should_keep = F.bool_or("_real") | (F.grouping_id() == get_grouping_id([]))
    totals = (
        df.withColumn("_real", F.lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([list(level_keys) for level_keys in levels.values()], *keys)
        .agg(
            level_name.alias(level_column), should_keep.alias("_wanted"), *aggregations
        )
        .filter("_wanted")
        .drop("_wanted")
    )
    return totals.select(level_column, *totals.drop(level_column).columns)
