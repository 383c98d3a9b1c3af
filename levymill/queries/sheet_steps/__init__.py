"""Queries that expose each step of parsing and cleaning manually maintained spreadsheets.

Use them to debug how the loaders handled a particular file, header or spelling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.text import title_case, trim
from levymill.jobs import workbook_run
from levymill.operators import policy
from levymill.plans.books import Books
from levymill.sources import imports
from levymill.sources.import_folder import (
    DEVICE_EXPORT_FILE,
    ORDER_FILE,
    POLICY_FILE,
    filter_files_by_kind,
)
from levymill.sources.tables import Tables
from levymill.storage import materialize


def _table(spark: SparkSession, data_dir: str, layout: layouts.Layout) -> DataFrame:
    return Tables.from_parquet(spark, data_dir)[layout]


def _load_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return filter_files_by_kind(Books.open(spark, data_dir).files, kind)


def _load_policy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.parse_policy_pages(_load_files(spark, data_dir, POLICY_FILE))


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by source file and sheet."""
    files = _load_files(spark, data_dir, ORDER_FILE)
    lines = imports.extract_raw_orders(imports.parse_data_pages(files))
    return lines.groupBy("source_file", "source_sheet").agg(
        F.count("*").alias("line_count")
    )


def column_map_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor records with their columns renamed according to the column map."""
    files = _load_files(spark, data_dir, DEVICE_EXPORT_FILE)
    column_map = _table(spark, data_dir, layouts.COLUMN_MAP)
    return imports.parse_vendor_exports(
        materialize(imports.parse_data_pages(files)), column_map
    )


def jurisdiction_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calculator workbook's machine map, resolving jurisdiction header aliases."""
    pages = workbook_run.input_pages(Books.open(spark, data_dir).files)
    devices = workbook_run.input_records(pages, "machine_map")
    return devices.select("file_path", "device_number", "jurisdiction_code")


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of each valid policy sheet, as normalized for matching."""
    pages = _load_policy_pages(spark, data_dir).filter(F.col("problem").isNull())
    headers = pages.select(
        "file_path", F.posexplode("header").alias("position", "header_name")
    )
    column_no = (F.col("position") + 1).alias("column_no")
    return headers.select("file_path", column_no, "header_name").dropna().distinct()


def column_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw policy values, falling back from spaced to underscored header names."""
    return imports.extract_policy_records(_load_policy_pages(spark, data_dir)).select(
        "source_file",
        "assumed_taxability",
        "rule_code",
        "class_notes",
        "tax_class_version",
    )


def policy_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project policy sheet rows onto the policy map's seven columns, keeping duplicates."""
    return imports.policy_rows(_load_policy_pages(spark, data_dir))


def distinct_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct policy sheet rows with their occurrence counts."""
    rows = policy_projection(spark, data_dir)
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("row_count"))


def sort_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the workbooks' policy maps by class so that rules for the same class are adjacent."""
    return policy.sort_by_class(imports.policy_map(_load_policy_pages(spark, data_dir)))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries with whitespace trimmed from their text columns."""
    trimmed_cols = [
        trim(name).alias(name) for name in ("description", "product_class", "category")
    ]
    return _table(spark, data_dir, layouts.CATALOG).select("entry_id", *trimmed_cols)


def class_category_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's class, category and derived policy key."""
    entries = _table(spark, data_dir, layouts.CATALOG)
    return policy.with_class_category(
        entries.select("entry_id", "product_class", "category")
    )


def proper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's raw taxability and the title-cased form used by the taxability map."""
    normalized = title_case(trim("assumed_taxability")).alias("proper_taxability")
    return _table(spark, data_dir, layouts.TAX_CLASSES).select(
        "sku", "assumed_taxability", normalized
    )
