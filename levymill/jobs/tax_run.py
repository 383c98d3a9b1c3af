"""Batch tax job that reads a folder of inputs and exports the fact table and summary."""

import logging
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from levymill import layouts
from levymill.operators.joins import SALE_KEY_COLUMNS, union_by_name
from levymill.operators.orders import normalize_orders, filter_paid
from levymill.operators.spreading import repartition_for_parallelism
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.plans.lookups import Lookups
from levymill.reports import exceptions, summaries
from levymill.session import run_concurrently
from levymill.settings import DEFAULT_SETTINGS, Settings
from levymill.sinks.exports import write_csv, write_summary_csv
from levymill.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    get_corrupt_records,
    read_csv,
    read_export,
    skip_ragged,
)
from levymill.sources.source_folder import SourceFolder
from levymill.sources.tables import Tables, apply_layout
from levymill.storage import materialize, working_tables

log = logging.getLogger(__name__)

_LOOKUPS = (
    layouts.TAX_CLASSES,
    layouts.MACHINE_MAP,
    layouts.RATES,
    layouts.JURISDICTIONS,
)
_DIAGNOSTIC_COLUMNS = (
    "source_file",
    "product_class",
    "resolved_by",
    "has_rate",
    "amount_ok",
    "raw_txn_date",
    "raw_net_sales",
)
# Partition column and values of the run's intermediate table.
_SECTION = "section"
_FACT = "fact"
_FAULTS = "faults"
_QUARANTINE = "quarantine"


class TaxRun:
    """Results of a tax run: the component fact, its summary, and unmapped SKUs and devices.

    The constructor raises ``InputError`` listing each missing input or column. DataFrames are lazy.
    """

    def __init__(self, books: Books):
        books.tables.require(*layouts.RUN_INPUTS.values())
        self._books = books

    @cached_property
    def fact(self) -> DataFrame:
        """One row per paid line, with a tax column per component."""
        return self._books.component_fact.select(facts.COMPONENT_COLUMNS)

    @cached_property
    def summary(self) -> DataFrame:
        """Fact table totals per jurisdiction."""
        return summaries.jurisdiction_summary(self.fact, "tax_total")

    @cached_property
    def unmapped_skus(self) -> DataFrame:
        """SKUs that were sold without a tax class and therefore treated as fully taxable."""
        return exceptions.unmapped_skus(
            self._books.classed_lines, self._books.lookups.sku_classes
        )

    @cached_property
    def unmapped_devices(self) -> DataFrame:
        """Devices whose sales had no jurisdiction and were therefore not taxed."""
        return exceptions.unmapped_devices(self._books.mapped_lines)


def _materialize_taxed_lines(source: SourceFolder, lookups: Lookups) -> DataFrame:
    """Materialize taxed paid lines and corrupt records, keeping only the columns the exports need.

    Each export reads only its ``section`` partition. The fact partition has every paid line. Lines
    with errors are also written to a second one, so reporting them does not rescan the fact.
    """
    raw_orders = source.unsifted.as_stored(layouts.ORDERS)
    corrupt_columns = (
        [CORRUPT_RECORD_COLUMN] if CORRUPT_RECORD_COLUMN in raw_orders.columns else []
    )
    orders = repartition_for_parallelism(
        apply_layout(raw_orders, layouts.ORDERS, corrupt_columns), SALE_KEY_COLUMNS
    )
    is_corrupt = (
        F.col(CORRUPT_RECORD_COLUMN).isNotNull() if corrupt_columns else F.lit(False)
    )
    lines = normalize_orders(orders, keep=corrupt_columns).filter(
        F.col("is_paid") | is_corrupt
    )
    fact = facts.component_fact(facts.mapped_lines(lines, lookups), lookups)
    cleaned_fact = exceptions.clear_parsed_raw_values(fact)
    sections = (
        F.when(is_corrupt, F.lit([_QUARANTINE]))
        .when(exceptions.has_error(), F.lit([_FACT, _FAULTS]))
        .otherwise(F.lit([_FACT]))
    )
    projected = cleaned_fact.select(
        *facts.COMPONENT_COLUMNS, *_DIAGNOSTIC_COLUMNS, *corrupt_columns
    )
    return materialize(
        projected.withColumn(_SECTION, F.explode(sections)), partition_by=_SECTION
    )


def _export_findings(findings: DataFrame, out: str, name: str) -> None:
    observation = Observation()
    path = write_csv(
        findings.observe(observation, F.count("*").alias("rows")), out, name
    )
    if row_count := observation.get["rows"]:
        log.warning("%s lists %d rows", path, row_count)


def run_tax(
    spark: SparkSession,
    source: str | Sequence[str],
    out: str,
    settings: Settings = DEFAULT_SETTINGS,
    splittable_csv: bool = False,
) -> DataFrame:
    """Compute tax on a source folder's orders, export CSV results and return the exported summary.

    Missing inputs fail the run before anything is written; other data errors do not. Unmapped SKUs
    and devices, ``line_exceptions`` and the ``quarantine`` of unreadable input are exported
    alongside the fact table. Orders are read and taxed once, and all exports reuse that result.
    """
    inputs = SourceFolder(spark, source, set_aside=True, splittable_csv=splittable_csv)
    with working_tables():
        inputs.require(*layouts.RUN_INPUTS.values())
        lookups = Lookups(inputs, settings)
        taxed_lines = _materialize_taxed_lines(inputs, lookups)
        fact = skip_ragged(taxed_lines.filter(F.col(_SECTION) == _FACT))
        error_lines = taxed_lines.filter(F.col(_SECTION) == _FAULTS)
        quarantined = taxed_lines.filter(F.col(_SECTION) == _QUARANTINE)
        corrupt_records = (
            [get_corrupt_records(quarantined)]
            if CORRUPT_RECORD_COLUMN in taxed_lines.columns
            else []
        )
        summary = summaries.jurisdiction_summary(fact, "tax_total")
        findings = {
            "unmapped_skus": exceptions.unmapped_skus(error_lines, lookups.sku_classes),
            "unmapped_devices": exceptions.unmapped_devices(error_lines),
            "line_exceptions": exceptions.find_line_exceptions(error_lines),
            "quarantine": union_by_name(
                inputs.quarantine(*_LOOKUPS), *corrupt_records
            ).hint("rebalance"),
        }
        summary_path, *_ = run_concurrently(
            spark,
            partial(
                write_summary_csv,
                summary,
                out,
                "sales_tax_summary",
                ["jurisdiction_code"],
            ),
            partial(
                write_csv, fact.select(facts.COMPONENT_COLUMNS), out, "sales_tax_fact"
            ),
            *[
                partial(_export_findings, df, out, name)
                for name, df in findings.items()
            ],
        )
    return read_export(spark, summary_path, summary.schema)


def flat_summary_from_csv(
    spark: SparkSession,
    orders: str,
    tax_class: str,
    machine_map: str,
    jurisdiction_rates: str,
    splittable_csv: bool = False,
) -> DataFrame:
    """Build the flat-rate summary of mapped jurisdictions from four CSV inputs.

    The load, normalize, fact and summary steps are separate calls that can be used independently.
    """
    tables = Tables.from_frames(
        sku_tax_class=read_csv(spark, layouts.TAX_CLASSES, tax_class),
        machine_map=read_csv(spark, layouts.MACHINE_MAP, machine_map),
        jurisdiction_rates=read_csv(spark, layouts.RATES, jurisdiction_rates),
    )
    raw_orders = read_csv(spark, layouts.ORDERS, orders, splittable=splittable_csv)
    partitioned_orders = repartition_for_parallelism(raw_orders, SALE_KEY_COLUMNS)
    fact = facts.flat_fact(
        filter_paid(normalize_orders(partitioned_orders)), Lookups(tables)
    )
    return summaries.mapped_summary(fact)
