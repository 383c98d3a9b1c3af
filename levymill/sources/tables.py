"""The input tables of a run, loaded lazily and validated against their layouts."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from levymill import storage
from levymill.errors import InputError
from levymill.layouts import POLICY, Layout
from levymill.operators.columns import conform_to_layout
from levymill.operators.policy import conform_policy


def table_path(folder: str, layout: Layout) -> str:
    """Return the path of a layout's Parquet table within a folder."""
    return f"{folder}/{layout.name}.parquet"


def apply_layout(df: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a DataFrame to the layout's columns, followed by any columns in ``keep``."""
    return (
        conform_policy(df, keep)
        if layout is POLICY
        else conform_to_layout(df, layout, keep)
    )


class Tables:
    """Input tables keyed by layout: ``tables[ORDERS]`` has exactly the columns of ``ORDERS``.

    ``loader`` returns a layout's table with its source schema, or ``None`` if there is none.
    """

    def __init__(self, loader: Callable[[Layout], DataFrame | None]):
        self._find = loader
        self._found: dict[str, DataFrame | None] = {}

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Self:
        """Create tables from DataFrames keyed by layout name."""
        return cls(lambda layout: frames.get(layout.name))

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Create tables backed by ``<folder>/<name>.parquet``."""

        def load_table(layout: Layout) -> DataFrame | None:
            path = table_path(folder, layout)
            return spark.read.parquet(path) if storage.exists(spark, path) else None

        return cls(load_table)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """Return a new ``Tables`` in which the given DataFrames override tables by name."""
        return Tables(
            lambda layout: (
                frames[layout.name] if layout.name in frames else self._open(layout)
            )
        )

    def _open(self, layout: Layout) -> DataFrame | None:
        if layout.name not in self._found:
            self._found[layout.name] = self._find(layout)
        return self._found[layout.name]

    def __contains__(self, layout: Layout) -> bool:
        return self._open(layout) is not None

    def as_stored(self, layout: Layout) -> DataFrame:
        """Return a table with its source schema."""
        df = self._open(layout)
        if df is None:
            raise InputError(f"missing input: {layout.name}")
        return df

    def __getitem__(self, layout: Layout) -> DataFrame:
        return apply_layout(self.as_stored(layout), layout)

    def require(self, *layouts: Layout) -> None:
        """Raise a single ``InputError`` listing all missing tables and columns, if any."""
        problems = []
        for layout in layouts:
            try:
                self[layout]
            except InputError as error:
                problems.extend(error.problems)
        if problems:
            raise InputError(*problems)
