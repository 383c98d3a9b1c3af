"""Map DataFrame columns to layout fields by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StructType,
)

from levymill.errors import InputError
from levymill.functions.parsing import parse_date, parse_decimal, parse_integer
from levymill.functions.text import WHITE_SPACE
from levymill.layouts import TEXT, Field, Layout


def normalize_header(header: str) -> str:
    """Trim and lowercase a column name for matching against layout fields."""
    return header.strip(WHITE_SPACE).lower()


def find_column(columns: Sequence[str], field: Field) -> int | None:
    """Return the index of the column matching ``field``, or ``None`` if there is no match."""
    normalized = [normalize_header(column) for column in columns]
    aliases = [normalize_header(header) for header in (*field.headers, field.name)]
    matches = [normalized.index(header) for header in aliases if header in normalized]
    if not matches:
        return None
    return min(matches) if field.leftmost else matches[0]


def find_missing_columns(columns: Sequence[str], layout: Layout) -> list[str]:
    """Return the names of required layout fields that have no matching column."""
    required = [field for field in layout.fields if field.required]
    return [field.name for field in required if find_column(columns, field) is None]


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null on failure. Arrays and structs must be JSON."""
    match data_type:
        case DateType():
            return parse_date(text)
        case DecimalType():
            return parse_decimal(text, data_type)
        case IntegerType():
            return parse_integer(text)
        case ArrayType() | StructType():
            return F.from_json(text, data_type)
        case _:
            return text.try_cast(data_type)


def conform_to_layout(
    df: DataFrame, layout: Layout, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the layout's columns in order, followed by any ``passthrough`` columns.

    Raises ``InputError`` listing all missing required columns.
    """
    schema = df.schema
    if [(f.name, f.dataType) for f in schema] == [
        (f.name, f.data_type) for f in layout.fields
    ]:
        return df
    if missing := find_missing_columns(schema.names, layout):
        raise InputError(f"{layout.name} lacks required columns: {', '.join(missing)}")

    def resolve(field: Field) -> Column:
        position = find_column(schema.names, field)
        if position is None:
            return F.lit(field.default).cast(field.data_type)
        column = F.col(f"column_{position}")
        if schema[position].dataType == TEXT:
            return parse_cell(column, field.data_type)
        return column.cast(field.data_type)

    renamed = df.toDF(*[f"column_{position}" for position in range(len(schema))])
    extras = [
        F.col(f"column_{schema.names.index(name)}").alias(name) for name in passthrough
    ]
    return renamed.select(
        *[resolve(field).alias(field.name) for field in layout.fields], *extras
    )
