"""Tax job for self-contained workbooks, each with its own orders and lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.layouts import ORDERS, RUN_INPUTS
from levymill.operators.joins import lookup_join
from levymill.plans import facts
from levymill.plans.lookups import Lookups
from levymill.reports.summaries import jurisdiction_summary
from levymill.session import run_concurrently
from levymill.settings import Settings
from levymill.sinks.exports import write_csv
from levymill.sources.csv_files import read_export
from levymill.sources.import_folder import CALCULATOR_FILE, filter_files_by_kind
from levymill.sources.pages import (
    extract_records_by_layout,
    missing_headers,
    normalize_sheet_pages,
)
from levymill.sources.tables import Tables
from levymill.sources.workbooks import (
    damaged_workbooks,
    is_input_sheet,
    unpack_workbooks,
)
from levymill.storage import materialize

_JOIN_KEYS = ("sku", "device_number", "jurisdiction_code")
_KEY_PREFIX_LENGTH = 64


def input_pages(files: DataFrame) -> DataFrame:
    """Return calculator workbook pages, with one row per page and input ``role`` its sheet matches.

    ``problem`` is set for corrupt workbooks and for sheets missing a required column.
    """
    roles = [
        F.when(
            is_input_sheet(layout),
            F.struct(
                F.lit(role).alias("name"),
                F.concat(
                    F.lit(f"{role} lacks columns: "), missing_headers(layout)
                ).alias("lack"),
            ),
        )
        for role, layout in RUN_INPUTS.items()
    ]
    return (
        normalize_sheet_pages(
            unpack_workbooks(filter_files_by_kind(files, CALCULATOR_FILE))
        )
        .withColumn("role", F.explode_outer(F.array_compact(F.array(*roles))))
        .select(
            "file_path",
            F.col("role.name").alias("role"),
            F.coalesce("problem", "role.lack").alias("problem"),
            "header",
            "records",
        )
        .dropna(how="all", subset=["role", "problem"])
    )


def input_records(pages: DataFrame, role: str) -> DataFrame:
    """Extract each workbook's records for an input role as strings, keeping its ``file_path``."""
    return extract_records_by_layout(
        pages.filter(F.col("role") == role), RUN_INPUTS[role], keep=["file_path"]
    )


def _namespace_join_keys(records: DataFrame) -> DataFrame:
    """Prefix join keys with a hash of the workbook path so they match only within that workbook."""
    prefix = F.sha2("file_path", 256)
    prefixed_keys = {
        key: F.concat(prefix, key) for key in _JOIN_KEYS if key in records.columns
    }
    return records.withColumns(prefixed_keys).withColumnRenamed(
        "file_path", "source_file"
    )


def build_workbook_fact(pages: DataFrame, problems: DataFrame) -> DataFrame:
    """Build the component fact for all valid workbooks in a single query plan.

    Each workbook is a snapshot: its placements are always effective, and ZIP fallback is disabled.
    """
    valid_pages = lookup_join(
        pages, problems.select("file_path"), "file_path", how="left_anti"
    )
    inputs = {
        layout.name: _namespace_join_keys(input_records(valid_pages, role)).drop(
            "effective_from", "effective_to"
        )
        for role, layout in RUN_INPUTS.items()
    }
    lookups = Lookups(Tables.from_frames(**inputs), Settings(allow_zip_fallback=False))
    fact = facts.component_fact(
        facts.build_mapped_sales(inputs[ORDERS.name], lookups), lookups
    )
    original_keys = {
        key: F.substr(key, F.lit(_KEY_PREFIX_LENGTH + 1)) for key in _JOIN_KEYS
    }
    return (
        fact.withColumns(original_keys)
        .select(F.col("source_file").alias("file_path"), *facts.COMPONENT_COLUMNS)
        .drop("line_id")
    )


def run_workbooks(files: DataFrame, out: str) -> DataFrame:
    """Compute tax for every calculator workbook in ``files`` and return the exported summary.

    Writes the fact table, the summary and the list of skipped workbooks with reasons as CSV.
    """
    spark = files.sparkSession
    pages = materialize(input_pages(files))
    problems = damaged_workbooks(pages).distinct()
    fact = build_workbook_fact(pages, problems)
    fact_path, _ = run_concurrently(
        spark,
        lambda: write_csv(fact, out, "sales_tax_fact"),
        lambda: write_csv(problems, out, "skipped_workbooks"),
    )
    exported_fact = read_export(spark, fact_path, fact.schema)
    summary = jurisdiction_summary(exported_fact, "tax_total", per=["file_path"])
    return read_export(
        spark, write_csv(summary, out, "sales_tax_summary"), summary.schema
    )
