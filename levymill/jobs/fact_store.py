"""Store the filing fact table and apply corrections to it with an audit trail."""

import json
from datetime import date
from decimal import Decimal
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill import layouts
from levymill.functions.aggregates import tally, total
from levymill.functions.text import trimmed_or_null
from levymill.operators.columns import conform_to_layout
from levymill.operators.joins import lookup_join, union_by_name
from levymill.operators.rates import rate_timeline, with_rates
from levymill.operators.tax import with_line_tax
from levymill.plans.books import Books
from levymill.plans.facts import FILING_COLUMNS
from levymill.plans.lookups import Lookups
from levymill.reports.returns import RETURN_KEY
from levymill.sinks.results import write_table
from levymill.sinks.versioned import Version, VersionedTable
from levymill.storage import materialize

CLASS_REPAIR = "class from catalog"
RATE_CORRECTION = "added rate "


class RateCorrection(NamedTuple):
    """A row that was missing from the rate table. It adds to the rates already in effect."""

    jurisdiction_code: str
    component: str
    rate: Decimal
    rate_effective_from: date
    rate_effective_to: date

    @property
    def cause(self) -> str:
        """The correction serialized as a parseable string that identifies it in the audit trail."""
        return RATE_CORRECTION + json.dumps(self._asdict(), default=str)


class FactStore:
    """The filing fact table at ``<path>/sales_tax_fact``, partitioned by filing period.

    A correction rewrites only the affected partitions and commits them atomically, so an
    interrupted correction leaves the previous version intact. ``audit_trail`` returns the old and
    new tax of each affected line.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.fact = VersionedTable(
            spark, f"{path}/sales_tax_fact", partition_by="filing_period"
        )
        self._trail = VersionedTable(spark, f"{path}/tax_changes")

    def store(self, books: Books) -> DataFrame:
        """Rebuild and publish the fact table, and return the stored result.

        Corrections are keyed on ``line_id``, so lines without one get a negative surrogate id.
        """
        books.tables.require(*layouts.RUN_INPUTS.values())
        line_id = F.coalesce("line_id", -1 - F.monotonically_increasing_id())
        fact = books.filing_fact.select(FILING_COLUMNS)
        return self.fact.replace(fact.withColumn("line_id", line_id))

    def audit_trail(self) -> DataFrame:
        """Return the old and new tax of every line corrected since the last full rebuild.

        Entries from uncommitted corrections are excluded.
        """
        if self._trail.latest() is None:
            return _build_audit_entries(
                self._stored_lines().limit(0), cause="", version=0
            )
        committed_keys = [
            f"{version.number} {version.tag}" for version in self._corrections()
        ]
        return self._trail.read().filter(
            F.concat_ws(" ", "fact_version", "cause").isin(committed_keys)
        )

    def _corrections(self) -> list[Version]:
        return list(takewhile(lambda version: version.tag, self.fact.history()))

    def _stored_lines(self) -> DataFrame:
        return self.fact.read().withColumn("previous_tax", F.col("line_tax"))

    def _apply(
        self, changes: DataFrame, changes_to_audit: DataFrame, cause: str
    ) -> None:
        """Append audit entries, then upsert the changes. The append is idempotent on retry."""
        if changes.isEmpty():
            return
        version = self.fact.latest().number + 1
        self._trail.append(
            _build_audit_entries(changes_to_audit, cause, version),
            tag=f"{version} {cause}",
        )
        self.fact.upsert(changes.select(FILING_COLUMNS), ["line_id"], tag=cause)

    def _added_rates(self, correction: RateCorrection) -> DataFrame:
        """Return the rate rows for this correction and all previously applied corrections."""
        rows = [
            json.loads(cause.removeprefix(RATE_CORRECTION))
            for cause in (
                correction.cause,
                *[version.tag for version in self._corrections()],
            )
            if cause.startswith(RATE_CORRECTION)
        ]
        return conform_to_layout(
            self.spark.createDataFrame(pa.Table.from_pylist(rows)), layouts.RATES
        )

    def restate_rates(self, rates: DataFrame, correction: RateCorrection) -> DataFrame:
        """Recompute tax for lines affected by a back-dated rate and report the impact per return.

        Rates are recomputed from the rate table and all corrections so far. Identical rate rows are
        deduplicated, so reapplying a correction or adding it to the table has no further effect.
        """
        in_jurisdiction = F.col("jurisdiction_code") == correction.jurisdiction_code
        in_date_range = F.col("txn_date").between(
            correction.rate_effective_from, correction.rate_effective_to
        )
        rate_struct = F.struct("has_rate", "state_rate", "local_rate")
        before_df = self._stored_lines()
        rerated_df = with_rates(
            before_df.filter(in_jurisdiction & in_date_range).withColumn(
                "previous_rating", rate_struct
            ),
            rate_timeline(
                rates.unionByName(self._added_rates(correction)).filter(in_jurisdiction)
            ),
        )
        changes = materialize(
            with_line_tax(rerated_df).filter(rate_struct != F.col("previous_rating"))
        )
        tax_changes = changes.filter(F.col("line_tax") != F.col("previous_tax"))
        self._apply(changes, tax_changes, correction.cause)
        return _summarize_correction_impact(before_df, self.fact.read(), tax_changes)

    def repair_classes(self, lookups: Lookups) -> DataFrame:
        """Backfill missing product classes from the catalog and recompute tax for those lines.

        Returns the full fact table with ``is_repaired`` and ``previous_tax`` added. Lines that
        remain unclassified are written to ``<path>/open_exceptions``.
        """
        class_lookup = (
            lookups.catalog.select(
                "sku", trimmed_or_null("product_class").alias("product_class")
            )
            .dropna()
            .join(lookups.sku_taxability, "sku")
            .select(
                "sku",
                "product_class",
                F.col("assumed_taxability_final").alias("taxability"),
            )
        )
        is_unclassified = F.col("product_class").isNull()
        lines = (
            self._stored_lines()
            .filter(is_unclassified)
            .drop("product_class", "taxability")
        )
        changes = materialize(
            with_line_tax(lookup_join(lines, class_lookup, "sku", how="inner"))
        )
        self._apply(changes, changes, CLASS_REPAIR)

        fact = self.fact.read()
        unresolved_df = fact.filter(is_unclassified).select(
            "line_id", *RETURN_KEY, "sku", "net_sales"
        )
        write_table(unresolved_df, self.path, "open_exceptions")
        repaired_df = self.audit_trail().filter(F.col("cause") == CLASS_REPAIR)
        previous_taxes = repaired_df.select("line_id", "previous_tax").distinct()
        return lookup_join(fact, previous_taxes, "line_id", spread_by=()).select(
            *fact.columns,
            F.coalesce("previous_tax", "line_tax").alias("previous_tax"),
            F.col("previous_tax").isNotNull().alias("is_repaired"),
        )


def _build_audit_entries(changes: DataFrame, cause: str, version: int) -> DataFrame:
    return changes.select(
        "line_id",
        *RETURN_KEY,
        "previous_tax",
        "line_tax",
        F.lit(cause).alias("cause"),
        F.lit(version).alias("fact_version"),
    )


def _summarize_correction_impact(
    before_df: DataFrame, after_df: DataFrame, tax_changes: DataFrame
) -> DataFrame:
    """Summarize the stored tax before and after a correction, by period and jurisdiction."""
    combined_df = union_by_name(
        before_df.select(*RETURN_KEY, F.col("line_tax").alias("tax_before")),
        after_df.select(*RETURN_KEY, F.col("line_tax").alias("tax_after")),
        tax_changes.select(*RETURN_KEY, F.lit(1).alias("changed")),
    )
    return combined_df.groupBy(*RETURN_KEY).agg(
        F.count("tax_after").alias("line_count"),
        tally("changed").alias("changed_lines"),
        total("tax_before").alias("tax_before"),
        total("tax_after").alias("tax_after"),
        total(F.coalesce("tax_after", -F.col("tax_before"))).alias("adjustment"),
    )
