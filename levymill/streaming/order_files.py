"""Streaming tax calculation for each order file that arrives in the import folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill import layouts
from levymill.functions.aggregates import tally
from levymill.functions.labels import first_matching_label
from levymill.functions.periods import filing_period
from levymill.operators.joins import lookup_join, union_by_name
from levymill.plans import facts
from levymill.plans.lookups import Lookups
from levymill.reports.summaries import jurisdiction_summary
from levymill.session import run_concurrently
from levymill.sinks.quarter_folders import (
    QUARTER_PARTITION_COLUMN,
    write_by_quarter,
    read_quarters,
)
from levymill.sinks.versioned import VersionedTable
from levymill.sources import imports
from levymill.sources.import_folder import ORDER_FILE, filter_files_by_kind
from levymill.sources.pages import file_error_reason
from levymill.storage import cached, materialize
from levymill.streaming.copy_guard import FileDeduplicator
from levymill.streaming.feeds import batch_tag, for_each_batch

SUMMARY_SCHEMA = """
    file_path string, jurisdiction_code string, archive_folder string,
    line_count bigint, net_sales decimal(28,2), tax_collected decimal(28,2)
"""
RUN_LOG_SCHEMA = """
    file_path string, status string, reason string, paid_lines bigint, malformed_records bigint
"""


def _build_file_fact(pages: DataFrame, lookups: Lookups) -> DataFrame:
    lines = facts.build_mapped_sales(imports.extract_raw_orders(pages), lookups)
    return (
        facts.component_fact(lines, lookups)
        .select(
            F.col("source_file").alias("file_path"),
            *facts.COMPONENT_COLUMNS,
            filing_period("received_at").alias(QUARTER_PARTITION_COLUMN),
        )
        .drop("line_id")
    )


def _build_run_log(paths: DataFrame, pages: DataFrame, fact: DataFrame) -> DataFrame:
    """Build one row per file: ``archived``, ``no_paid_lines``, ``held_back`` or ``failed`` with a reason."""
    combined_df = union_by_name(
        paths,
        pages.select(
            "file_path",
            F.lit(True).alias("opened"),
            file_error_reason(layouts.ORDERS).alias("problem"),
            F.array_size("malformed").alias("malformed"),
        ),
        fact.select("file_path", "net_sales"),
    )
    reason = F.max("problem")
    paid_lines = F.count("net_sales")
    status_conditions = {
        "held_back": F.count("opened") == 0,
        "failed": reason.isNotNull(),
        "no_paid_lines": paid_lines == 0,
    }
    status = first_matching_label(status_conditions, otherwise="archived")
    return combined_df.groupBy("file_path").agg(
        status.alias("status"),
        reason.alias("reason"),
        paid_lines.alias("paid_lines"),
        tally("malformed").alias("malformed_records"),
    )


def compute_tax_for_new_files(
    files: DataFrame, lookups: Lookups, out: str, deduplicate_files: bool = False
) -> DataFrame:
    """Compute tax for each new order file in a stream and return all archived file summaries.

    Each file's fact and summary rows are written to ``<out>/archive``, partitioned by the quarter
    of its ``received_at``, and its status to ``<out>/run_log``. All files in a batch are processed
    in one plan, and an invalid file only produces a log entry. A replayed batch overwrites its own
    earlier output. A duplicate file at another path is processed again unless ``deduplicate_files``
    is set, which filters each batch through a ``FileDeduplicator`` first.
    """
    spark, lookups = files.sparkSession, lookups.frozen(*facts.COMPONENT_LOOKUPS)
    archive_path = f"{out}/archive"
    run_log = VersionedTable(spark, f"{out}/run_log")
    run_log.create_if_missing(StructType.fromDDL(RUN_LOG_SCHEMA))
    deduplicator = FileDeduplicator(files, out) if deduplicate_files else None

    def compute_and_write_tax(
        batch_df: DataFrame, batch_id: int, accepted_files: DataFrame | None = None
    ) -> None:
        files_to_parse = (
            batch_df
            if accepted_files is None
            else lookup_join(batch_df, accepted_files, "file_path", how="semi")
        )
        pages = materialize(imports.parse_data_pages(files_to_parse))
        fact = materialize(_build_file_fact(pages, lookups)).withColumn(
            "batch", F.lit(batch_id)
        )
        summary = jurisdiction_summary(
            fact, "tax_total", per=["file_path", QUARTER_PARTITION_COLUMN, "batch"]
        )
        run_concurrently(
            spark,
            lambda: write_by_quarter(fact, archive_path, "fact", per=["batch"]),
            lambda: write_by_quarter(summary, archive_path, "summary", per=["batch"]),
        )
        run_log.append(
            _build_run_log(batch_df.select("file_path"), pages, fact),
            batch_tag(batch_id),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if deduplicator:
                deduplicator.sort_out(
                    batch_df,
                    batch_tag(batch_id),
                    partial(compute_and_write_tax, batch_df, batch_id),
                )
            else:
                compute_and_write_tax(batch_df, batch_id)

    for_each_batch(filter_files_by_kind(files, ORDER_FILE), out, process_batch)
    return read_quarters(
        spark, archive_path, "summary", StructType.fromDDL(SUMMARY_SCHEMA)
    )
