"""Append-based incremental aggregation by key, so write cost scales with batch size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.functions.money import TOTAL
from levymill.operators.joins import anti_join
from levymill.sinks.versioned import VersionedTable

# Aggregates that can be reapplied to merge partial results.
_MERGE_EXPRESSIONS = {
    "tally": "coalesce(sum({}), 0)",
    "total": f"CAST(coalesce(sum({{}}), 0) AS {TOTAL.simpleString()})",
    "min": "min({})",
    "max": "max({})",
}
_KEY_HASH = "key_hash"
# Small Parquet pages without dictionary encoding let point lookups read only the relevant pages.
_POINT_LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "500",
    "parquet.enable.dictionary": "false",
}
# Above this many keys per batch, a full scan is cheaper than point lookups.
_MAX_LOOKUP_KEYS = 10_000


class RunningTotals:
    """A table of partial aggregates that are merged on read into one row per key.

    ``contributions`` defines the schema. Columns in ``aggregations`` are merged using ``tally``,
    ``total``, ``min`` or ``max``, and the rest form the grouping key. ``shown_as`` is a SQL query
    over the merged ``totals`` that defines the view exposed to readers.
    """

    def __init__(
        self,
        path: str,
        contributions: DataFrame,
        aggregations: Mapping[str, str],
        shown_as: str = "SELECT * FROM totals",
    ):
        self._keys = [
            name for name in contributions.columns if name not in aggregations
        ]
        self._sums = [
            f"{_MERGE_EXPRESSIONS[agg].format(name)} AS {name}"
            for name, agg in aggregations.items()
        ]
        merge_query = (
            f"SELECT {', '.join(self._keys + self._sums)} FROM {{rows}} GROUP BY ALL"
        )
        view = f"WITH totals AS ({merge_query}) {shown_as}"
        self._table = VersionedTable(
            contributions.sparkSession,
            path,
            view=view,
            options=_POINT_LOOKUP_WRITE_OPTIONS,
        )
        self._table.create_if_missing(self._hashed(self.added(contributions)).schema)

    def _hashed(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(_KEY_HASH, F.xxhash64(*self._keys))

    def added(self, increments: DataFrame) -> DataFrame:
        """Aggregate contributions or partial totals into one row per key."""
        return increments.groupBy(*self._keys).agg(*map(F.expr, self._sums))

    def is_at(self, tag: str) -> bool:
        """Return whether the most recently added batch has this tag."""
        return self._table.is_at(tag)

    def add(self, increments: DataFrame, tag: str) -> None:
        """Append a batch of contributions or totals, unless the latest batch has the same tag."""
        self._table.append(
            increments,
            tag,
            lambda df: self._hashed(self.added(df)).sortWithinPartitions(_KEY_HASH),
        )

    def unknown(self, totals: DataFrame) -> DataFrame:
        """Return the rows with new keys. ``totals`` is read twice, so materialize it first."""
        existing_df = self._table.stored_rows()
        hashes = self._hashed(totals).select(_KEY_HASH).take(_MAX_LOOKUP_KEYS + 1)
        if len(hashes) <= _MAX_LOOKUP_KEYS:
            hash_literals = ", ".join(f"{value}L" for (value,) in hashes) or "NULL"
            existing_df = existing_df.filter(f"{_KEY_HASH} IN ({hash_literals})")
        return anti_join(totals, existing_df, self._keys)

    def read(self) -> DataFrame:
        """Read the current totals through the ``shown_as`` view."""
        return self._table.read()
