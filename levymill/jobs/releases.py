"""Quarterly point-in-time snapshots of vendor sales, as of each quarter's sign-off date.

A release is an immutable manifest, ``releases/<version>/<quarter>.json``, written after its data.
It holds the settings and points to a directory under ``runs/`` with the quarter's sales, catalog,
policy and audit fact, and the other lookup tables. Quarters released together share that
directory and are computed in a single query plan.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levymill import layouts, storage
from levymill.errors import InputError, ReproductionError
from levymill.functions.aggregates import tally, total
from levymill.functions.money import TOTAL
from levymill.functions.periods import filing_period, quarter_end
from levymill.operators import catalog, policy
from levymill.operators.joins import materialize_lookup, union_by_name
from levymill.operators.orders import normalize_exports
from levymill.plans import facts
from levymill.plans.books import Books
from levymill.plans.lookups import Lookups
from levymill.reports.returns import DAYS_TO_FILE
from levymill.session import run_concurrently
from levymill.settings import Settings
from levymill.sources.tables import Tables, table_path

QUARTER = "release_quarter"

_POINT_IN_TIME_INPUTS = (layouts.DEVICE_EXPORTS, layouts.CATALOG, layouts.POLICY)
_FULL_SNAPSHOT_INPUTS = (
    layouts.MACHINE_MAP,
    layouts.RATES,
    layouts.JURISDICTIONS,
    layouts.PRODUCT_RULES,
)
_FACT = "audit_fact_rows"
_ROW_HASH = "_row_hash"


def _dated_sales(books: Books) -> DataFrame:
    """Return vendor rows with a sale date, adding the quarter, sign-off date and on-time flag."""
    signoff_date = F.date_add(quarter_end("sale_date"), DAYS_TO_FILE)
    is_on_time = F.coalesce(
        F.col("received_at").cast("date") <= signoff_date, F.lit(True)
    )
    release_columns = {
        QUARTER: filing_period("sale_date"),
        "signoff_date": signoff_date,
        "in_time": is_on_time,
    }
    # explode blocks predicate pushdown, which would repeat the costly time zone conversion per filter.
    sales = books.exports.withColumn("sale_date", F.explode(F.array("sale_date")))
    return sales.filter(F.col("sale_date").isNotNull()).withColumns(release_columns)


def _resolve_quarterly_taxability(
    known: dict[str, DataFrame], lookups: Lookups, own_catalog: bool
) -> DataFrame:
    """Return each sold SKU's distinct taxability rows, with the ``quarters`` they apply to."""
    exports, catalog_entries, policy_sheet = (
        known[layout.name] for layout in _POINT_IN_TIME_INPUTS
    )
    partition_keys = [QUARTER]
    rules = lookups.tables[layouts.PRODUCT_RULES]
    class_policy = policy.get_current_policy(
        policy.policy_revisions(policy_sheet, partition_keys), partition_keys
    )
    sold_skus = exports.select(QUARTER, "sku").distinct()
    if own_catalog:
        products = catalog.get_current_catalog(
            catalog_entries.join(sold_skus, sold_skus.columns, "left_semi"),
            partition_keys,
        )
        sku_rules = policy.resolve_sku_rules(products, rules, partition_keys)
    else:
        sku_rules = policy.resolve_sku_rules(lookups.catalog, rules).join(
            sold_skus, "sku"
        )
    taxability = policy.resolve_taxability(sku_rules, class_policy, partition_keys)
    grouped = taxability.groupBy(taxability.drop(QUARTER).columns)
    return grouped.agg(F.collect_list(QUARTER).alias("quarters"))


def _tax_quarterly_sales(
    known: dict[str, DataFrame], lookups: Lookups, own_catalog: bool = True
) -> DataFrame:
    """Compute tax on each quarter's sales using that quarter's policy and catalog snapshots.

    Other reference data comes from ``lookups``, as does the catalog if ``own_catalog`` is false.
    """
    quarterly_lookups = lookups.replaced(
        sku_taxability=materialize_lookup(
            _resolve_quarterly_taxability(known, lookups, own_catalog)
        )
    )
    sales = normalize_exports(
        known[layouts.DEVICE_EXPORTS.name], lookups.settings.time_zone
    )
    return facts.audit_fact(
        sales, quarterly_lookups, F.array_contains("quarters", F.col(QUARTER))
    )


def _find_mismatched_quarters(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the quarters in which two fact tables differ, comparing rows as multisets.

    Identical rows start in different tasks, so they are shuffled before aggregation. The hash
    is used only for partitioning and sorting; every column is compared.
    """
    signed = union_by_name(
        left.withColumn("sign", F.lit(1)), right.withColumn("sign", F.lit(-1))
    )
    repartitioned = signed.withColumn(_ROW_HASH, F.xxhash64(*left.columns)).repartition(
        _ROW_HASH
    )
    grouped = repartitioned.groupBy(_ROW_HASH, *left.columns)
    unmatched = grouped.agg(F.sum("sign").alias("excess")).filter("excess <> 0")
    return unmatched.agg(F.sort_array(F.collect_set(QUARTER))).first()[0]


class Releases:
    """Manage the quarterly releases of one version under a root directory."""

    def __init__(self, spark: SparkSession, path: str, version: str):
        self.spark, self.path = spark, path
        self._folder = f"{path}/releases/{version}"

    def quarters(self) -> list[str]:
        """List the quarters that have been released."""
        files = storage.glob(self.spark, f"{self._folder}/*.json")
        return [file.rpartition("/")[2].removesuffix(".json") for file in files]

    def _read(
        self, run: str, name: str, schema: StructType, quarters: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema]).add(QUARTER, layouts.TEXT)
        )
        df = reader.parquet(f"{self.path}/{run}/{name}")
        return df.filter(F.col(QUARTER).isin(list(quarters)))

    def _known(self, run: str, quarters: Sequence[str]) -> dict[str, DataFrame]:
        return {
            table.name: self._read(run, table.name, table.schema, quarters)
            for table in _POINT_IN_TIME_INPUTS
        }

    def freeze(self, books: Books, quarters: Sequence[str] | None = None) -> list[str]:
        """Snapshot and return the unreleased ``quarters``, defaulting to all with sales."""
        sales, tables = _dated_sales(books), books.tables
        signoff_dates = sales.select(QUARTER, "signoff_date").distinct().collect()
        released = self.quarters()
        pending = {
            q: day
            for q, day in signoff_dates
            if q not in released and (quarters is None or q in quarters)
        }
        if not pending:
            return []
        run = f"runs/{uuid.uuid4().hex}"
        folder = f"{self.path}/{run}"
        signoffs = F.explode(
            F.map_from_arrays(F.lit(list(pending)), F.lit(list(pending.values())))
        )

        def snapshot_at_signoff(layout: layouts.Layout, date_column: str) -> DataFrame:
            df = tables[layout].select("*", signoffs.alias(QUARTER, "signoff_date"))
            return df.filter(
                F.isnull(date_column) | (F.col(date_column) <= F.col("signoff_date"))
            )

        def write_snapshot(df: DataFrame, name: str, columns: Sequence[str]) -> None:
            df.select(*columns, QUARTER).write.parquet(
                f"{folder}/{name}", partitionBy=QUARTER
            )

        snapshots = {
            layouts.DEVICE_EXPORTS: sales.filter(
                F.col("in_time") & F.col(QUARTER).isin(list(pending))
            ),
            layouts.CATALOG: snapshot_at_signoff(layouts.CATALOG, "listed_on"),
            layouts.POLICY: snapshot_at_signoff(layouts.POLICY, "last_updated"),
        }
        run_concurrently(
            self.spark,
            *[
                partial(write_snapshot, df, table.name, table.columns)
                for table, df in snapshots.items()
            ],
            *[
                partial(tables[table].write.parquet, table_path(folder, table))
                for table in _FULL_SNAPSHOT_INPUTS
            ],
        )
        write_snapshot(
            _tax_quarterly_sales(self._known(run, pending), books.lookups),
            _FACT,
            facts.AUDIT_COLUMNS,
        )
        manifest = json.dumps({"run": run, **json.loads(books.settings.to_json())})
        for quarter in pending:
            storage.create_text(self.spark, f"{self._folder}/{quarter}.json", manifest)
        return sorted(pending)

    def _by_note(self, quarters: Sequence[str] | None) -> dict[str, list[str]]:
        released = self.quarters()
        quarters_by_manifest = defaultdict(list)
        for quarter in released if quarters is None else quarters:
            if quarter not in released:
                raise InputError(f"{quarter} has no release in {self._folder}")
            quarters_by_manifest[
                storage.read_text(self.spark, f"{self._folder}/{quarter}.json")
            ].append(quarter)
        return quarters_by_manifest

    def reproduce(self, quarters: Sequence[str] | None = None) -> list[DataFrame]:
        """Recompute releases from their snapshots alone and return each run's stored fact table.

        Raises ``ReproductionError`` if any row differs.
        """
        verified_facts = []
        for manifest, run_quarters in self._by_note(quarters).items():
            run = json.loads(manifest)["run"]
            tables = Tables.from_parquet(self.spark, f"{self.path}/{run}")
            taxed = _tax_quarterly_sales(
                self._known(run, run_quarters),
                Lookups(tables, Settings.from_json(manifest)),
            )
            recomputed = taxed.select(*facts.AUDIT_COLUMNS, QUARTER)
            stored = self._read(
                run, _FACT, recomputed.drop(QUARTER).schema, run_quarters
            )
            if differing := _find_mismatched_quarters(recomputed, stored):
                raise ReproductionError(
                    f"the stored fact differs in {', '.join(differing)}"
                )
            verified_facts.append(stored)
        return verified_facts

    def explain(self, books: Books) -> DataFrame:
        """Reconcile the reproduced tax with the current tax, by quarter and jurisdiction.

        The difference is attributed to later catalog entries, policy changes and late-arriving
        sales. Rate or rule changes since a release are included in the policy effect.
        """
        current_fact = facts.audit_fact(_dated_sales(books), books.lookups)
        runs = [
            (json.loads(manifest)["run"], run_quarters)
            for manifest, run_quarters in self._by_note(None).items()
        ]
        reproduced, *recatalogued = run_concurrently(
            self.spark,
            self.reproduce,
            *[
                partial(
                    _tax_quarterly_sales,
                    self._known(*run),
                    books.lookups,
                    own_catalog=False,
                )
                for run in runs
            ],
        )

        def select_step_tax(fact: DataFrame, step: Column) -> DataFrame:
            signoff_date = F.date_add(quarter_end("order_date"), DAYS_TO_FILE).alias(
                "signoff_date"
            )
            period = F.col(QUARTER).alias("filing_period")
            tax_column = "sales_tax_computed"
            return fact.select(
                period,
                "jurisdiction_code",
                signoff_date,
                step.alias("step"),
                tax_column,
            )

        group_keys = ["filing_period", "jurisdiction_code", "signoff_date"]
        step = F.col("step")
        released, with_new_catalog, with_new_policy, late = (
            total("tax", where=step == name)
            for name in ("released", "recatalogued", "in time", "late")
        )
        return (
            union_by_name(
                select_step_tax(
                    current_fact, F.when(F.col("in_time"), "in time").otherwise("late")
                ),
                *[select_step_tax(fact, F.lit("released")) for fact in reproduced],
                *[
                    select_step_tax(fact, F.lit("recatalogued"))
                    for fact in recatalogued
                ],
            )
            .groupBy(*group_keys, "step")
            .agg(F.count("*").alias("rows"), F.sum("sales_tax_computed").alias("tax"))
            .groupBy(*group_keys)
            .agg(
                tally("rows", where=step == "released").alias("released_rows"),
                tally("rows", where=step == "late").alias("late_rows"),
                released.alias("released_tax"),
                (with_new_catalog - released).cast(TOTAL).alias("catalog_effect"),
                (with_new_policy - with_new_catalog).cast(TOTAL).alias("policy_effect"),
                late.alias("late_tax"),
                total("tax", where=step.isin("in time", "late")).alias("current_tax"),
            )
        )
