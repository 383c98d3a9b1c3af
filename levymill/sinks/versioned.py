"""A versioned Parquet table with atomic commits.

Each write goes to a new folder and is then committed by a numbered JSON manifest listing the
table's current folders. A job that fails midway therefore leaves the previous version intact, and
signed-off figures remain readable after a correction. Data is never deleted. Concurrent writers
are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill import storage
from levymill.errors import InputError
from levymill.operators.joins import union_by_name, upserted

# Number of appended folders in one tier that are compacted into one folder in the next tier.
COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Version:
    """A published table snapshot. ``tag`` identifies the run or batch that produced it."""

    number: int
    tag: str | None
    schema: dict
    folders: list[str]
    view: str | None = None


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by one low-cardinality column.

    A writer may set ``view``, a SQL query over the stored ``{rows}`` that is applied on read.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        view: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._view = view
        self._options = options or {}

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _load(self, number: int) -> Version:
        return Version(
            **json.loads(storage.read_text(self.spark, self._version_file(number)))
        )

    def history(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._version_file(number))

        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return map(self._load, range(latest_number, 0, -1))

    def latest(self) -> Version | None:
        """Return the current version, or ``None`` if nothing has been published yet."""
        return next(self.history(), None)

    def is_at(self, tag: str) -> bool:
        """Return whether the current version has this tag, i.e. that write is already committed."""
        latest = self.latest()
        return latest is not None and latest.tag == tag

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect it."""
        version = self.latest() if number is None else self._load(number)
        df = self._rows(version)
        return self.spark.sql(version.view, rows=df) if version.view else df

    def stored_rows(self) -> DataFrame:
        """Read the current version without applying its view."""
        return self._rows(self.latest())

    def _rows(self, version: Version | None, skipped: int = 0) -> DataFrame:
        if version is None:
            raise InputError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not (folders := version.folders[skipped:]):
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.select(*schema.names)

    def create_if_missing(self, schema: StructType) -> None:
        """Publish an empty table if no version exists yet."""
        if self.latest() is None:
            self._publish(schema, [], tag=None)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored table."""
        self._publish(df.schema, self._write(df), tag)
        return self.read()

    def append(
        self,
        df: DataFrame,
        tag: str,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to an unpartitioned table. A retry with the current tag is a no-op.

        Tiered compaction keeps both the folder count and write amplification logarithmic in the
        number of appends. If given, ``compact`` is applied to all rows before they are written.
        """
        self.create_if_missing(df.schema)
        latest = self.latest()
        if tag == latest.tag:
            return
        num_retained = len(latest.folders)
        counter = latest.number
        while counter % COMPACTION_FAN_IN == 0:
            num_retained = max(num_retained - (COMPACTION_FAN_IN - 1), 0)
            counter = counter // COMPACTION_FAN_IN
        if num_retained < len(latest.folders):
            df = union_by_name(self._rows(latest, skipped=num_retained), df)
        df = compact(df) if compact else df
        self._publish(df.schema, latest.folders[:num_retained] + self._write(df), tag)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        A key's partition value must not change. ``changes`` is read several times, so materialize
        it first.
        """
        current_df = self.read()
        if self.partition_by:
            partition_values = [
                row[0] for row in changes.select(self.partition_by).distinct().collect()
            ]
            partition_col = F.col(self.partition_by)
            current_df = current_df.filter(
                partition_col.isin(partition_values)
                | (partition_col.isNull() & (None in partition_values))
            )
        merged_df = upserted(current_df, changes, keys)
        new_folders = self._write(merged_df)
        rewritten_partitions = {_parse_partition(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in self.latest().folders
            if _parse_partition(folder) not in rewritten_partitions
        ]
        self._publish(merged_df.schema, retained_folders + new_folders, tag)

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"write=w{uuid.uuid4().hex}"
        if not self.partition_by:
            df.write.options(**self._options).parquet(f"{self.path}/{folder}")
            return [folder]
        storage.write_partitioned(
            df, f"{self.path}/{folder}", self.partition_by, **self._options
        )
        partitions = storage.glob(
            self.spark, f"{self.path}/{folder}/{self.partition_by}=*"
        )
        return [f"{folder}/{partition.rpartition('/')[2]}" for partition in partitions]

    def _publish(self, schema: StructType, folders: list[str], tag: str | None) -> None:
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        version = Version(number, tag, schema.jsonValue(), folders, self._view)
        manifest_json = json.dumps(asdict(version))
        storage.create_text(
            self.spark, self._version_file(version.number), manifest_json
        )


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]
