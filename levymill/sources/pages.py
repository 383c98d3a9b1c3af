"""A common page schema for CSV files and workbook sheets, with columns resolved per file header.

Spark's CSV reader applies one column order to all files in a scan and cannot report which files
are corrupt. Exports whose columns vary by file are therefore parsed here with SQL expressions.

A page is a size-limited chunk of one file's records:

- ``problem``: the reason the file is unreadable, otherwise null
- ``sheet_name``: null for CSV
- ``header``: the trimmed header cells
- ``records``: the well-formed records, as arrays of cells
- ``malformed``: the raw text of records whose field count differs from the header's
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.labels import first_matching_label
from levymill.functions.text import trim
from levymill.layouts import Field, Layout
from levymill.sources.csv_files import MALFORMED_RECORD
from levymill.sources.xlsx import ROWS_PER_PAGE

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on large files.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
_PAGE_PATTERN = rf"(?:{_RECORD_PATTERN}[\r\n]*+){{1,{ROWS_PER_PAGE}}}+"
_BYTE_ORDER_MARK = "\ufeff"


def _split_record(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _trim_header(header: Column) -> Column:
    return F.transform(header, lambda name: trim(name))


def with_csv_pages(df: DataFrame, content_col: str) -> DataFrame:
    """Replace a column of CSV bytes with a page struct, producing one row per page.

    Every input row produces at least one output row. Null bytes produce a null page.
    """
    text = F.col("csv_text")
    error = F.col("csv_problem")
    header = F.col("csv_header")
    decoded = F.try_validate_utf8(F.col(content_col).cast("string"))
    error_conditions = {
        "not UTF-8": text.isNull(),
        "no header": ~text.rlike(r"[^\r\n]"),
        "broken quoting": ~text.rlike(_VALID_QUOTING_PATTERN),
    }
    body = F.regexp_replace(text, rf"\A[\r\n]*+{_RECORD_PATTERN}", "")
    pages_df = (
        df.withColumn(
            "csv_text", F.regexp_replace(decoded, rf"\A{_BYTE_ORDER_MARK}", "")
        )
        .withColumns(
            {
                "csv_problem": first_matching_label(error_conditions),
                "is_csv": F.col(content_col).isNotNull(),
            }
        )
        .withColumn(
            "csv_header",
            F.when(error.isNull(), F.regexp_extract(text, _RECORD_PATTERN, 0)),
        )
        .withColumn("csv_header", _trim_header(_split_record(header)))
        .withColumn(
            "page",
            F.explode_outer(
                F.when(
                    error.isNull(), F.regexp_extract_all(body, F.lit(_PAGE_PATTERN), 0)
                )
            ),
        )
    )
    lines = F.regexp_extract_all(
        F.coalesce("page", F.lit("")), F.lit(_RECORD_PATTERN), 0
    )
    parsed_df = pages_df.withColumn(
        "lines",
        F.transform(
            lines,
            lambda line: F.struct(
                line.alias("text"), _split_record(line).alias("cells")
            ),
        ),
    )

    def has_expected_field_count(line: Column) -> Column:
        return F.size(line["cells"]) == F.size(header)

    page = F.struct(
        error.alias("problem"),
        header.alias("header"),
        F.filter("lines", has_expected_field_count)["cells"].alias("records"),
        F.filter("lines", lambda line: ~has_expected_field_count(line))["text"].alias(
            "malformed"
        ),
    )
    return parsed_df.withColumn(content_col, F.when(F.col("is_csv"), page)).select(
        *df.columns
    )


def normalize_sheet_pages(workbook_pages: DataFrame) -> DataFrame:
    """Convert workbook pages to the common schema: row 1 is the header, ``malformed`` is empty."""
    return workbook_pages.withColumns(
        {
            "header": _trim_header(F.col("header")),
            "records": F.filter("rows", lambda row: row["row_no"] > 1)["cells"],
            "malformed": F.array().cast("array<string>"),
        }
    ).drop("rows")


def header_position(field: Field) -> Column:
    """Return the 1-based position of a field in the page header, or null if it is missing."""
    positions = [
        F.nullifzero(F.array_position("header", name).cast("int"))
        for name in field.headers
    ]
    return F.least(*positions) if field.leftmost else F.coalesce(*positions)


def missing_headers(layout: Layout) -> Column:
    """Return a page's missing required columns as a comma-separated string, or null if none."""
    missing = [
        F.when(header_position(field).isNull(), field.headers[0])
        for field in layout.fields
        if field.required
    ]
    return F.nullif(F.concat_ws(", ", *missing), F.lit(""))


def extract_records_by_position(
    pages: DataFrame, positions: Mapping[Field, Column], keep: Sequence[str]
) -> DataFrame:
    """Return one row per record, with fields read by position as strings; empty cells are null."""
    positions_df = pages.select(
        *keep,
        "records",
        *[position.alias(field.name) for field, position in positions.items()],
    )

    def extract_field(field: Field) -> Column:
        position = F.col(field.name)
        value = F.nullif(F.get("record", position - 1), F.lit(""))
        return (
            F.when(position.isNull(), F.lit(field.default))
            .otherwise(value)
            .alias(field.name)
        )

    return positions_df.withColumn("record", F.explode("records")).select(
        *keep, *map(extract_field, positions)
    )


def extract_records_by_layout(
    pages: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract records as strings from the pages that have all of the layout's required columns."""
    positions = {
        field: header_position(field) for field in layout.fields if field.headers
    }
    return extract_records_by_position(
        pages.filter(missing_headers(layout).isNull()), positions, keep
    )


def file_error_reason(layout: Layout | None = None) -> Column:
    """Return the reason a page's file is rejected: unreadable, or missing ``layout`` columns."""
    if layout is None:
        return F.col("problem")
    return F.coalesce(
        "problem", F.concat(F.lit("missing columns: "), missing_headers(layout))
    )


def quarantine(pages: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return unreadable files, files missing columns and malformed records, each with a reason."""
    rejected_files = (
        pages.select("file_path", file_error_reason(layout).alias("reason"))
        .dropna()
        .distinct()
    )
    malformed_records = pages.select(
        "file_path",
        F.lit(MALFORMED_RECORD).alias("reason"),
        F.explode("malformed").alias("record"),
    )
    return rejected_files.unionByName(malformed_records, allowMissingColumns=True)
