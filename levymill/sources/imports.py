"""Parse orders, vendor exports and policy sheets from the import folder into DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.aggregates import single_distinct_value
from levymill.functions.labels import first_matching_label
from levymill.functions.money import coalesce_zero
from levymill.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    parse_timestamp,
)
from levymill.functions.taxability import class_category, parse_taxability
from levymill.functions.text import is_blank, trim, trimmed_or_null
from levymill.operators import policy
from levymill.operators.columns import parse_cell
from levymill.operators.joins import lookup_join
from levymill.sources.import_folder import OTHER_FILE, POLICY_FILE, file_kind
from levymill.sources.pages import (
    extract_records_by_layout,
    extract_records_by_position,
    normalize_sheet_pages,
    with_csv_pages,
)
from levymill.sources.workbooks import (
    has_extension,
    is_input_sheet,
    with_workbook_pages,
    unpack_workbooks,
)
from levymill.storage import materialize

UNSUPPORTED_FORMAT_REASON = "not a CSV file or workbook"

_LINEAGE_COLUMNS = {"file_path": "source_file", "sheet_name": "source_sheet"}
_VENDOR_TIME_PARSERS = {"sold_at": parse_timestamp, "order_date": parse_iso_date}


def parse_data_pages(files: DataFrame, any_date_format: bool = False) -> DataFrame:
    """Parse each CSV file and each workbook's data sheet into pages, in a single pass.

    The data sheet is the tax-class sheet for policy workbooks and the orders sheet otherwise. A
    file with an unsupported format or null contents yields one page whose ``problem`` is
    ``UNSUPPORTED_FORMAT_REASON``.
    """
    content, csv = F.col("file_bytes"), F.col("csv")
    files_by_format = files.withColumns(
        {
            "csv": F.when(has_extension(".csv"), content),
            "file_bytes": F.when(has_extension(".xlsx"), content),
        }
    )
    no_sheet = F.isnull("sheet_no")
    is_data_sheet = F.when(
        file_kind() == POLICY_FILE, is_input_sheet(layouts.TAX_CLASSES)
    ).otherwise(is_input_sheet(layouts.ORDERS))
    sheets = normalize_sheet_pages(
        with_workbook_pages(files_by_format, any_date_format).filter(
            no_sheet | is_data_sheet
        )
    )
    problem = F.coalesce(
        csv["problem"],
        "problem",
        F.when(csv.isNull() & no_sheet, UNSUPPORTED_FORMAT_REASON),
    )
    return with_csv_pages(sheets, "csv").select(
        *files.drop("file_bytes").columns,
        problem.alias("problem"),
        "sheet_name",
        *[
            F.coalesce(csv[name], name).alias(name)
            for name in ("header", "records", "malformed")
        ],
    )


def import_manifest(files: DataFrame) -> DataFrame:
    """Return one row per file with its kind, size, read status and record counts."""
    files_with_metadata = files.select(
        "file_path",
        file_kind().alias("file_kind"),
        F.length("file_bytes").cast("long").alias("byte_count"),
        F.when(file_kind() != OTHER_FILE, F.col("file_bytes")).alias("file_bytes"),
    )
    is_readable = F.col("problem").isNull()
    status_conditions = {
        "readable": is_readable,
        "ignored": F.col("problem") == UNSUPPORTED_FORMAT_REASON,
    }
    status = first_matching_label(status_conditions, otherwise="unreadable")
    return (
        parse_data_pages(files_with_metadata)
        .groupBy("file_path", "file_kind", status.alias("file_status"), "byte_count")
        .agg(
            F.sum(F.when(is_readable, F.size("records"))).alias("record_count"),
            F.sum(F.when(is_readable, F.size("malformed"))).alias("malformed_count"),
        )
    )


def parse_deduplicated_order_pages(files: DataFrame) -> DataFrame:
    """Parse order files into pages, flagging files with a duplicate content hash in ``problem``.

    The earliest received file is the original, with ties broken by path. Dates may have any format.
    """
    hashed_files = files.withColumn("content_hash", F.sha2("file_bytes", 256))
    pages = materialize(parse_data_pages(hashed_files, any_date_format=True))
    is_readable = F.isnull("problem")
    first_path = F.min(F.struct("received_at", "file_path"))["file_path"].alias(
        "first_path"
    )
    duplicate_hashes = (
        pages.filter(is_readable)
        .groupBy("content_hash")
        .agg(
            first_path, F.isnull(single_distinct_value("file_path")).alias("has_copies")
        )
        .filter("has_copies")
    )
    is_duplicate = is_readable & (F.col("file_path") != F.col("first_path"))
    reason = F.when(is_duplicate, F.concat(F.lit("copy of "), "first_path"))
    joined_pages = lookup_join(
        pages, materialize(duplicate_hashes), "content_hash", spread_by=["file_path"]
    )
    return joined_pages.withColumn("problem", F.coalesce("problem", reason))


def extract_raw_orders(pages: DataFrame) -> DataFrame:
    """Extract order records as strings, with their source file, sheet and received timestamp."""
    records = extract_records_by_layout(
        pages, layouts.ORDERS, keep=[*_LINEAGE_COLUMNS, "received_at"]
    )
    return records.withColumnsRenamed(_LINEAGE_COLUMNS)


def parse_orders(pages: DataFrame) -> DataFrame:
    """Extract orders and parse their dates, quantities and amounts. Invalid amounts become zero."""
    parsed_columns = {
        "txn_date": parse_date("txn_date"),
        "qty": parse_integer("qty"),
        "net_sales": coalesce_zero(parse_decimal("net_sales")),
    }
    return extract_raw_orders(pages).withColumns(parsed_columns)


def clean_column_map(column_map: DataFrame) -> DataFrame:
    """Trim and deduplicate the column map, dropping rows with a blank raw or target header."""
    trimmed_columns = [
        trimmed_or_null(name).alias(name) for name in layouts.COLUMN_MAP.columns
    ]
    return column_map.select(*trimmed_columns).dropna().distinct()


def build_header_mapping(column_map: DataFrame) -> DataFrame:
    """Map each raw header to its ``target_header``, or to null if the mapping is ambiguous."""
    header_pairs = clean_column_map(column_map)
    return header_pairs.groupBy("raw_header").agg(
        single_distinct_value("target_header").alias("target_header")
    )


def parse_vendor_exports(
    pages: DataFrame, column_map: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse vendor records into typed columns, renaming headers using the column map.

    The map is applied once per distinct header row, not per record. If several headers map to the
    same column, the leftmost is used. ``pages`` is read twice, so materialize it first.
    """
    positions = (
        pages.select("header")
        .distinct()
        .select("header", F.posexplode("header").alias("position", "raw_header"))
        .join(build_header_mapping(column_map), "raw_header")
        .groupBy("header")
        .pivot("target_header", [field.name for field in layouts.VENDOR_FIELDS])
        .agg(F.min(F.col("position") + 1))
    )
    pages_with_positions = lookup_join(
        pages, materialize(positions), "header", spread_by=["file_path"]
    )
    records = extract_records_by_position(
        pages_with_positions,
        {field: F.col(field.name) for field in layouts.VENDOR_FIELDS},
        [*_LINEAGE_COLUMNS, *keep],
    )

    def parse_field(field: layouts.Field) -> Column:
        if parser := _VENDOR_TIME_PARSERS.get(field.name):
            return parser(field.name)
        return parse_cell(F.col(field.name), field.data_type)

    parsed_columns = {field.name: parse_field(field) for field in layouts.VENDOR_FIELDS}
    return records.withColumnsRenamed(_LINEAGE_COLUMNS).withColumns(parsed_columns)


def _has_header(*names: str) -> Column:
    return F.arrays_overlap("header", F.lit(list(names))).eqNullSafe(True)


def parse_policy_pages(files: DataFrame) -> DataFrame:
    """Parse each workbook's policy sheet, setting ``problem`` if it is missing or invalid."""
    policy_sheet_no = F.array_position("sheet_names", policy.POLICY_TAB)
    problem = first_matching_label(
        {
            f"no {policy.POLICY_TAB} sheet": policy_sheet_no == 0,
            "no class or category column": ~_has_header(*policy.KEY_HEADERS),
        }
    )
    pages = unpack_workbooks(files).filter(
        F.col("problem").isNotNull()
        | (F.col("sheet_no") == F.greatest(policy_sheet_no, F.lit(1)))
    )
    return normalize_sheet_pages(pages).withColumn(
        "problem", F.coalesce("problem", problem)
    )


def extract_policy_records(pages: DataFrame) -> DataFrame:
    """Extract raw records from policy sheets, resolving each workbook's header aliases."""
    valid_pages = pages.filter(F.col("problem").isNull()).withColumn(
        "has_combined_key", _has_header(policy.COMBINED_KEY_HEADER)
    )
    records = extract_records_by_layout(
        valid_pages, layouts.POLICY, keep=[*_LINEAGE_COLUMNS, "has_combined_key"]
    )
    return records.withColumnsRenamed(_LINEAGE_COLUMNS)


def policy_rows(pages: DataFrame) -> DataFrame:
    """Extract policy records and normalize them to the taxability map schema."""
    class_key = F.when(
        F.col("has_combined_key"), F.upper(trim("product_class"))
    ).otherwise(class_category("product_class", "category"))
    return policy.clean_policy_rows(
        extract_policy_records(pages).withColumn("class_category", class_key)
    )


def policy_map(pages: DataFrame) -> DataFrame:
    """Build a deduplicated taxability map from all policy workbooks, keeping each row's source."""
    return policy_rows(pages).distinct()


def class_rulings(pages: DataFrame) -> DataFrame:
    """Return each class's ruling from the most recently received workbook that lists it.

    Ties go to the path that sorts last. ``taxability`` is null if the workbook has conflicting
    values for the class.
    """
    received_times = pages.select(
        F.col("file_path").alias("source_file"), "received_at"
    ).distinct()
    workbook_rulings = (
        policy_rows(pages)
        .filter(~is_blank("class_category"))
        .groupBy("class_category", "source_file")
        .agg(
            single_distinct_value(parse_taxability("assumed_taxability")).alias(
                "taxability"
            ),
            *[
                F.min(name).alias(name)
                for name in ("rule_code", "class_notes", "tax_class_version")
            ],
        )
    )
    latest_ruling = F.max(F.struct("received_at", *workbook_rulings.columns[1:])).alias(
        "ruling"
    )
    latest_df = (
        workbook_rulings.join(received_times, "source_file")
        .groupBy("class_category")
        .agg(latest_ruling)
    )
    return materialize(latest_df.select("class_category", "ruling.*"))


def rulings_to_policy(rulings: DataFrame) -> DataFrame:
    """Convert unambiguous rulings to policy rows, with the source workbook as ``policy_source``."""
    return rulings.filter(F.col("taxability").isNotNull()).select(
        F.col("class_category").alias("product_class"),
        F.col("taxability").alias("assumed_taxability"),
        "rule_code",
        "class_notes",
        "tax_class_version",
        F.col("received_at").cast("date").alias("last_updated"),
        F.col("source_file").alias("policy_source"),
    )
