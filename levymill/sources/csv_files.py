"""Read large CSV inputs with Spark's native reader and map them to a layout by header name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill.layouts import TEXT, Layout
from levymill.operators.columns import conform_to_layout
from levymill.operators.joins import union_by_name

# This column is null unless a record has more or fewer fields than its header.
CORRUPT_RECORD_COLUMN = "_ragged_record"
MALFORMED_RECORD = "malformed record"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Quoted fields may contain newlines, so files are read in parallel but cannot be split.
    "multiLine": "true",
    # Fail if a part file's header differs from the first, instead of misaligning its columns.
    "enforceSchema": "false",
    # With a null sentinel that never occurs, an empty field is null and "" stays an empty string.
    "nullValue": "\uffff",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # Spark can validate a record's field count only if it parses every field.
    "columnPruning": "false",
}


def _file_name() -> Column:
    """Return the URL-decoded source file name, preserving literal ``+`` characters."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def mark_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Convert non-null ``CORRUPT_RECORD_COLUMN`` values to structs of file name and raw record."""
    corrupt_record = F.struct(
        _file_name().alias("file_path"), F.col(CORRUPT_RECORD_COLUMN).alias("record")
    )
    return raw_df.withColumn(
        CORRUPT_RECORD_COLUMN,
        F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), corrupt_record),
    )


def scan_input(
    spark: SparkSession, layout: Layout, path: str, splittable: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of part files with the same header, as string columns.

    Corrupt records are flagged in ``CORRUPT_RECORD_COLUMN``. Set ``splittable`` if no quoted field
    contains a newline, so that multiple tasks can read one file. If the layout has a
    ``source_file`` column and the input does not, it is populated with the input file name.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", not splittable)
    raw_df = reader.csv(
        path, StructType([*reader.csv(path).schema]).add(CORRUPT_RECORD_COLUMN, TEXT)
    )
    if "source_file" in layout.columns and "source_file" not in raw_df.columns:
        raw_df = raw_df.withColumn("source_file", _file_name())
    return mark_corrupt_records(raw_df)


def get_corrupt_records(rows: DataFrame) -> DataFrame:
    """Return the records flagged as corrupt, formatted as quarantine entries."""
    record = F.regexp_replace(
        f"{CORRUPT_RECORD_COLUMN}.record", r"\A[\r\n]+|[\r\n]+\z", ""
    )
    return rows.filter(
        F.col(CORRUPT_RECORD_COLUMN).isNotNull() & _force_field_read(rows)
    ).select(
        f"{CORRUPT_RECORD_COLUMN}.file_path",
        F.lit(MALFORMED_RECORD).alias("reason"),
        record.alias("record"),
    )


def _force_field_read(rows: DataFrame) -> Column:
    """Return an always-true predicate that references a data column.

    Spark rejects CSV queries that reference only the corrupt record column.
    """
    return F.coalesce(F.length(rows[0].cast("string")), F.lit(0)) >= 0


def skip_ragged(rows: DataFrame) -> DataFrame:
    """Drop the records flagged as corrupt."""
    if CORRUPT_RECORD_COLUMN not in rows.columns:
        return rows
    return rows.filter(F.isnull(CORRUPT_RECORD_COLUMN) & _force_field_read(rows)).drop(
        CORRUPT_RECORD_COLUMN
    )


def refuse_ragged(rows: DataFrame) -> DataFrame:
    """Add an assertion that fails the job on a corrupt record, reporting its file and contents."""
    if CORRUPT_RECORD_COLUMN not in rows.columns:
        return rows
    message = F.concat_ws(
        ": ",
        f"{CORRUPT_RECORD_COLUMN}.file_path",
        F.lit(MALFORMED_RECORD),
        f"{CORRUPT_RECORD_COLUMN}.record",
    )
    assertion = F.isnull(F.assert_true(F.isnull(CORRUPT_RECORD_COLUMN), message))
    # A filter pushed below the assertion could drop a corrupt record based on misaligned values.
    # The partition ID is nondeterministic, so Spark does not push predicates past this condition.
    pushdown_barrier = F.spark_partition_id() >= 0
    return rows.filter(
        F.when(pushdown_barrier, assertion) & _force_field_read(rows)
    ).drop(CORRUPT_RECORD_COLUMN)


def read_csv(
    spark: SparkSession, layout: Layout, *paths: str, splittable: bool = False
) -> DataFrame:
    """Read CSV input and cast it to the layout's types. Each path may have its own header.

    Keys remain strings to preserve leading zeros and padding. A corrupt record fails the job,
    because its values would end up in the wrong columns.
    """
    raw_dfs = [scan_input(spark, layout, path, splittable) for path in paths]
    return union_by_name(
        *[conform_to_layout(refuse_ragged(raw_df), layout) for raw_df in raw_dfs]
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export produced by this library, using the schema it was written with."""
    string_schema = ", ".join(f"`{field.name}` string" for field in schema)
    raw_df = spark.read.options(**CSV_READ_OPTIONS).schema(string_schema).csv(path)
    return raw_df.select(*[F.col(field.name).cast(field.dataType) for field in schema])
