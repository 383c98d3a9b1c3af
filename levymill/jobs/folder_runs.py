"""End-to-end jobs that build the tax return or vendor sign-off from an import folder.

Both jobs account for every file. They write their inputs to ``<out>/source``, which any other job
can use as its source, and rejected inputs to ``<out>/quarantine``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import __version__, layouts
from levymill.functions.aggregates import tally
from levymill.functions.periods import filing_period
from levymill.jobs import archive
from levymill.layouts import Layout
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.reports import coverage, exceptions, returns
from levymill.session import run_concurrently
from levymill.settings import DEFAULT_SETTINGS, FilingFrequency, Settings
from levymill.sinks.exports import write_csv, write_period_csvs
from levymill.sinks.quarter_folders import write_by_quarter, quarter_folder
from levymill.sinks.results import write_table, write_tables
from levymill.sources.source_folder import SourceFolder
from levymill.sources.tables import Tables

VENDOR_INPUTS = (
    layouts.DEVICE_EXPORTS,
    layouts.POLICY,
    layouts.CATALOG,
    layouts.PRODUCT_RULES,
    layouts.MACHINE_MAP,
    layouts.RATES,
    layouts.JURISDICTIONS,
)


def _materialize_books(
    source: SourceFolder, required: Sequence[Layout], out: str, settings: Settings
) -> Books:
    source.require(*required)
    available = {
        layout.name: layout
        for layout in (*required, *layouts.LOOKUPS)
        if layout in source
    }
    stored = write_tables(
        f"{out}/source", **{name: source[layout] for name, layout in available.items()}
    )
    write_table(source.quarantine(*available.values()), out, "quarantine")
    return Books(Tables.from_frames(**stored), settings)


def return_from_exports(
    spark: SparkSession,
    folder: str | Sequence[str],
    out: str,
    settings: Settings = DEFAULT_SETTINGS,
    version_tag: str = __version__,
) -> DataFrame:
    """Compute tax on the order exports, export and archive the tax return, and return its figures.

    Lines that could not be fully taxed are exported as ``line_exceptions`` alongside the fact
    table. Archived quarters with no sales in the folder are left unchanged.
    """
    source = SourceFolder(spark, folder, set_aside=True)
    books = _materialize_books(source, list(layouts.RUN_INPUTS.values()), out, settings)
    lines = exceptions.clear_parsed_raw_values(books.filing_fact)
    diagnostic_columns = [
        "source_file",
        "received_at",
        "amount_ok",
        "raw_txn_date",
        "raw_net_sales",
    ]
    fact = write_table(
        lines.select(*facts.FILING_COLUMNS, "valid_from", *diagnostic_columns),
        out,
        "sales_tax_fact",
    )

    weights = books.lookups.split_weights
    figures = quarterly_figures = write_table(
        returns.compute_figures_with_lineage(fact, weights), out, "filing_return"
    )
    quarterly_fact = fact.withColumn("filing_period", filing_period("txn_date"))
    if settings.filing_frequency != FilingFrequency.QUARTERLY:
        quarterly_figures = returns.compute_figures_with_lineage(
            quarterly_fact, weights
        )
    archive_path = f"{out}/archive"
    release = F.lit(archive.store_release(books, archive_path, version_tag)).alias(
        "release"
    )

    def write_archive(df: DataFrame, dataset: str) -> None:
        write_by_quarter(
            df.select("*", release, quarter_folder("filing_period")),
            archive_path,
            dataset,
        )

    run_concurrently(
        spark,
        partial(
            write_period_csvs, figures, out, "filing_return_csv", returns.FIGURE_ORDER
        ),
        partial(
            write_csv, exceptions.find_line_exceptions(fact), out, "line_exceptions"
        ),
        partial(write_archive, quarterly_fact, "fact"),
        partial(write_archive, quarterly_figures, "return"),
    )
    return figures


def sign_off_vendor_folder(
    spark: SparkSession,
    folder: str | Sequence[str],
    out: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, bool]:
    """Back-calculate tax from the vendor exports using finance's latest policy workbooks.

    Writes ``audit_fact_rows``, ``vendor_summary``, the rows needing review (``audit_fact_dq``) and
    ``policy_conflicts``. Returns the summary and whether overall coverage meets the threshold.
    """
    source = SourceFolder(spark, folder, set_aside=True)
    books = _materialize_books(source, VENDOR_INPUTS, out, settings)
    audit_rows = books.audit_fact.select(
        *facts.AUDIT_COLUMNS, "filing_period", "has_rate"
    )
    fact = write_table(audit_rows, out, "audit_fact_rows")
    reports = {
        "vendor_summary": coverage.vendor_coverage(fact),
        "audit_fact_dq": exceptions.find_uncovered_audit_rows(fact),
    }
    if rulings := source.class_rulings():
        conflicts = rulings.filter(F.isnull("taxability"))
        reports["policy_conflicts"] = conflicts.select("class_category", "source_file")
    summary = write_tables(out, **reports)["vendor_summary"]
    passed = summary.agg(
        coverage.meets_coverage_threshold(tally("covered_rows"), F.sum("row_count"))
    ).first()[0]
    return summary, bool(passed)
