"""Archive partitioned by quarter. Each quarter can be reproduced and overwritten independently.

Directory layout::

    archive_folder=2025_Q4/content=fact/      the quarter's fact rows
    archive_folder=2025_Q4/content=summary/   its jurisdiction summary
    releases/<version tag>-<id>/              the lookup tables and parameters of one run

The ``release`` column of each archived row identifies the lookup tables used to compute its tax.
"""

import re
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from levymill import layouts, storage
from levymill.errors import InputError
from levymill.functions.aggregates import total
from levymill.functions.periods import UNDATED_PERIOD, filing_period
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.reports.summaries import jurisdiction_summary
from levymill.session import run_concurrently
from levymill.sinks.quarter_folders import (
    QUARTER_PARTITION_COLUMN,
    write_by_quarter,
    write_empty_quarter,
    quarter_folder,
    read_quarters,
)
from levymill.sources.tables import table_path

ARCHIVED_LOOKUPS = (
    layouts.TAX_CLASSES,
    layouts.MACHINE_MAP,
    layouts.RATES,
    layouts.JURISDICTIONS,
)
_QUARTER_LABEL_PATTERN = rf"\d+_Q[1-4]|{UNDATED_PERIOD}"


def release_folder(path: str, release: str) -> str:
    """Where a release keeps its lookups, as Parquet tables, and its ``parameters.json``."""
    return f"{path}/releases/{release}"


def store_release(books: Books, path: str, version_tag: str) -> str:
    """Snapshot a run's lookup tables and parameters to the archive and return the release name."""
    release = f"{version_tag}-{uuid.uuid4().hex[:8]}"
    release_dir = release_folder(path, release)
    write_tasks = [
        partial(books.tables[layout].write.parquet, table_path(release_dir, layout))
        for layout in ARCHIVED_LOOKUPS
        if layout in books.tables
    ]
    run_concurrently(books.spark, *write_tasks)
    storage.create_text(
        books.spark, f"{release_dir}/parameters.json", books.settings.to_json()
    )
    return release


def archive_quarters(
    books: Books, path: str, version_tag: str, quarters: Sequence[str] | None = None
) -> DataFrame:
    """Archive the component fact table by sale quarter and return the full archived table.

    By default, only partitions with sales in ``books`` are overwritten, each in full. If
    ``quarters`` is given, exactly those are overwritten, and any without sales become empty.
    Partitioning uses the sale date, not processing time. Undated lines go to ``undated``.
    """
    books.tables.require(*layouts.RUN_INPUTS.values())
    if invalid_labels := [
        label
        for label in quarters or ()
        if not re.fullmatch(_QUARTER_LABEL_PATTERN, label)
    ]:
        raise InputError(
            *[f"{label!r} is not a quarter such as 2025_Q4" for label in invalid_labels]
        )
    fact = books.component_fact.select(
        *facts.COMPONENT_COLUMNS,
        F.lit(store_release(books, path, version_tag)).alias("release"),
        quarter_folder(filing_period("txn_date")),
    )
    selected_df = (
        fact
        if quarters is None
        else fact.filter(F.col(QUARTER_PARTITION_COLUMN).isin(list(quarters)))
    )
    observation = Observation()
    labels = F.concat_ws(" ", F.collect_set(QUARTER_PARTITION_COLUMN))
    write_by_quarter(
        selected_df.observe(observation, labels.alias("filled")), path, "fact"
    )
    written_quarters = observation.get["filled"].split()

    written_df = read_quarters(books.spark, path, "fact", fact.schema).filter(
        F.col(QUARTER_PARTITION_COLUMN).isin(written_quarters)
    )
    summary = jurisdiction_summary(
        written_df, "tax_total", per=[QUARTER_PARTITION_COLUMN, "release"]
    )
    write_by_quarter(storage.materialize(summary), path, "summary")
    for quarter in set(quarters or ()) - set(written_quarters):
        write_empty_quarter(fact, path, "fact", quarter)
        write_empty_quarter(summary, path, "summary", quarter)
    return read_quarters(books.spark, path, "fact", fact.schema)


def archive_totals(archived_fact: DataFrame) -> DataFrame:
    """Compute control totals for each archive partition."""
    return archived_fact.groupBy(QUARTER_PARTITION_COLUMN).agg(
        F.count("*").alias("line_count"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        total("net_sales").alias("net_sales"),
        total("tax_total").alias("tax_total"),
    )


def latest_quarter(archived_fact: DataFrame) -> str | None:
    """Return the label of the latest quarter with dated sales, or None if there are none."""
    return archived_fact.agg(filing_period(F.max("txn_date"))).first()[0]
