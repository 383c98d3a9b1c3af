"""Helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema_ddl, *rows):
    """Create a DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(layout, *rows):
    """Create an Arrow table with the layout's schema from dicts; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(layout.schema))


def make_input_df(spark, layout, *rows):
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(layout, *rows), layout.schema)


def _to_tuples(arrow_table):
    columns = [column.to_pylist() for column in arrow_table.columns]
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns, strict=True)
    ]


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def collect_by_key(df, key, *columns):
    """Collect a dict mapping a unique key to a column value, or to a tuple for several columns."""
    rows = list(collect_multiset(df, key, *columns).elements())
    values = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values) == len(rows), f"{key} is not unique"
    return values


def open_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, connection, query):
    """Assert that column names, types and rows match the query's, with a tolerance for doubles."""
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
        )

    def approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    if pa.float64() in actual.schema.types:
        assert sort_rows(_to_tuples(actual)) == [
            approx_row(row) for row in sort_rows(_to_tuples(expected))
        ]
    else:
        assert_same_rows(Counter(_to_tuples(actual)), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that two multisets are equal, reporting only a few differing rows on failure."""
    actual = Counter(actual)
    expected = Counter(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
