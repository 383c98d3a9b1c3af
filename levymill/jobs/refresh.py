"""Refresh the eight published tables in a fixed order."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import __version__, layouts
from levymill.functions.aggregates import fingerprint, total
from levymill.functions.money import TOTAL
from levymill.operators.joins import union_by_name
from levymill.operators.placements import placement_timeline
from levymill.operators.policy import sort_by_class, taxability_map
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.reports import coverage, exceptions, lookup_quality, summaries
from levymill.session import run_concurrently
from levymill.settings import DEFAULT_SETTINGS, Settings
from levymill.sinks.versioned import VersionedTable
from levymill.sources.import_folder import list_files
from levymill.sources.source_folder import SourceFolder

log = logging.getLogger(__name__)

INPUTS = (
    *layouts.RUN_INPUTS.values(),
    layouts.JURISDICTIONS,
    layouts.DEVICE_EXPORTS,
    layouts.CATALOG,
    layouts.PRODUCT_RULES,
    layouts.POLICY,
)

# Columns of the mapped lines that no output table needs.
_UNPUBLISHED = (
    "raw_txn_date",
    "raw_net_sales",
    "txn_status",
    "qty",
    "source_file",
    "received_at",
)

Build = Callable[[Books], DataFrame]

PUBLISHED_TABLES: dict[str, Build] = {
    "taxability_map": lambda books: sort_by_class(
        taxability_map(books.tables[layouts.POLICY])
    ),
    "rate_timeline": lambda books: books.lookups.rate_timeline,
    "placement_timeline": lambda books: placement_timeline(books.lookups.stays),
    "audit_fact_rows": lambda books: books.audit_fact.select(facts.AUDIT_COLUMNS),
    "fact_components": lambda books: books.component_fact.select(
        facts.COMPONENT_COLUMNS
    ),
    "unmatched_descriptions": lambda books: exceptions.unmatched_descriptions(
        books.classed_lines, books.lookups.catalog
    ),
    "coverage_summary": lambda books: coverage.coverage_summary(books.filing_fact),
    "summary_rollup": lambda books: summaries.device_rollup(books.filing_fact),
}

QUALITY_TABLES: dict[str, Build] = {
    "taxability_map_dq": lambda books: lookup_quality.find_policy_issues(
        taxability_map(books.tables[layouts.POLICY])
    ),
    "rate_window_dq": lambda books: lookup_quality.find_rate_issues(
        books.tables[layouts.RATES]
    ),
    "machine_map_dq": lambda books: lookup_quality.find_placement_issues(
        books.tables[layouts.MACHINE_MAP], books.tables[layouts.JURISDICTIONS]
    ),
}


def _compute_run_tag(
    spark: SparkSession, source: str | Sequence[str], settings: Settings
) -> str:
    """Return a tag that changes only when the source files, settings or library version change."""
    sources = [source] if isinstance(source, str) else source
    files = union_by_name(
        *[list_files(spark, path).withColumn("source", F.lit(path)) for path in sources]
    )
    digest = files.agg(fingerprint(*files.columns)).first()[0]
    return f"{digest} {__version__} {settings.to_json()}"


def _tax_control_total(table_name: str) -> Column:
    totals = {
        "audit_fact_rows": total("sales_tax_computed"),
        "fact_components": total("tax_total"),
        "summary_rollup": total("tax_due", where=F.col("rollup_level") == "device"),
    }
    return totals.get(table_name, F.lit(None).cast(TOTAL))


def published_table(spark: SparkSession, out: str, name: str) -> VersionedTable:
    """Return the named table that ``refresh`` maintains under ``out``."""
    return VersionedTable(spark, f"{out}/{name}")


def control_totals(spark: SparkSession, out: str) -> DataFrame:
    """Read each published table and return its row count and, where applicable, its tax total."""
    totals = [
        published_table(spark, out, name)
        .read()
        .agg(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            _tax_control_total(name).alias("tax_control"),
        )
        for step_no, name in enumerate(PUBLISHED_TABLES, start=1)
    ]
    return reduce(DataFrame.unionByName, totals)


def refresh(
    spark: SparkSession,
    source: str | Sequence[str],
    out: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the published and data quality tables, and return control totals.

    All inputs are validated before the first write, and a table is replaced only once its new
    version is complete. Tables already built from the same files and settings are skipped, so an
    interrupted refresh resumes where it left off, provided ``out`` is outside the source folder.
    """
    books = Books(SourceFolder(spark, source), settings)
    books.tables.require(*INPUTS)
    run_tag = _compute_run_tag(spark, source, settings)
    builders = PUBLISHED_TABLES | QUALITY_TABLES
    stale_tables = [
        name
        for name in builders
        if not published_table(spark, out, name).is_at(run_tag)
    ]
    if stale_tables:
        books = books.frozen("stays", "rate_timeline").mapped_once(*_UNPUBLISHED)

    def publish(*names: str) -> None:
        for name in names:
            if name in stale_tables:
                published_table(spark, out, name).replace(
                    builders[name](books), run_tag
                )
                log.info("Published %s", name)

    run_concurrently(
        spark, partial(publish, *PUBLISHED_TABLES), partial(publish, *QUALITY_TABLES)
    )
    return control_totals(spark, out)
