"""One operator's input tables and the facts derived from them, exposed as lazy DataFrames."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from levymill import layouts
from levymill.operators.joins import SALE_KEY_COLUMNS
from levymill.operators.orders import normalize_exports, normalize_orders, filter_paid
from levymill.operators.placements import with_jurisdiction
from levymill.operators.sku_classes import with_tax_class
from levymill.operators.spreading import repartition_for_parallelism
from levymill.operators.tax import expand_by_rate
from levymill.plans import facts
from levymill.plans.lookups import Lookups
from levymill.settings import DEFAULT_SETTINGS, Settings
from levymill.sources.tables import Tables
from levymill.storage import materialize


class Books:
    """Entry point for reports and jobs. Sales data is not read until a Spark action runs."""

    def __init__(self, tables: Tables, settings: Settings = DEFAULT_SETTINGS):
        self.tables = tables
        self.settings = settings
        self.lookups = Lookups(tables, settings)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Create an instance from a directory of Parquet tables."""
        return cls(Tables.from_parquet(spark, data_dir), settings)

    def frozen(self, *lookup_names: str) -> Self:
        """Return a copy with the named lookups materialized, for jobs that join them repeatedly."""
        books = type(self)(self.tables, self.settings)
        books.lookups = self.lookups.frozen(*lookup_names)
        return books

    def mapped_once(self, *drop_columns: str) -> Self:
        """Return a copy with ``mapped_lines`` materialized for reuse, excluding ``drop_columns``.

        Parsing and mapping are the expensive steps: they shuffle the sales data when the SKU sheet
        or the machine map is too large to broadcast.
        """
        books = type(self)(self.tables, self.settings)
        books.lookups = self.lookups
        books.classed_lines = books.mapped_lines = materialize(
            self.mapped_lines.drop(*drop_columns)
        )
        return books

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the input tables belong to."""
        return self.tables.as_stored(layouts.ORDERS).sparkSession

    @cached_property
    def files(self) -> DataFrame:
        """Files in the import folder, read from the ``import_files`` table."""
        return repartition_for_parallelism(
            self.tables[layouts.IMPORT_FILES], ["file_path"]
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Raw order lines."""
        return repartition_for_parallelism(
            self.tables[layouts.ORDERS], SALE_KEY_COLUMNS
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Normalized order lines with typed columns."""
        return normalize_orders(self.orders)

    @cached_property
    def paid_lines(self) -> DataFrame:
        """Order lines filtered to paid sales."""
        return filter_paid(self.lines)

    @cached_property
    def classed_lines(self) -> DataFrame:
        """Paid lines with their product class and taxability."""
        return with_tax_class(self.paid_lines, self.lookups.sku_classes)

    @cached_property
    def placed_lines(self) -> DataFrame:
        """Paid lines with their jurisdiction, for reports that do not need the product class."""
        return with_jurisdiction(self.paid_lines, self.lookups.stays)

    @cached_property
    def mapped_lines(self) -> DataFrame:
        """Paid lines with their product class, taxability and jurisdiction."""
        return with_jurisdiction(self.classed_lines, self.lookups.stays)

    @cached_property
    def rate_lines(self) -> DataFrame:
        """Paid lines in long format: one row per line and applicable rate row, with its tax."""
        return expand_by_rate(self.mapped_lines, self.tables[layouts.RATES])

    @cached_property
    def exports(self) -> DataFrame:
        """Normalized vendor export rows with their local sale date and gross price."""
        exports = repartition_for_parallelism(
            self.tables[layouts.DEVICE_EXPORTS], SALE_KEY_COLUMNS
        )
        return normalize_exports(exports, self.settings.time_zone)

    @cached_property
    def filing_fact(self) -> DataFrame:
        """Paid lines with tax calculated on tax-exclusive amounts and rounded once per line."""
        return facts.filing_fact(self.mapped_lines, self.lookups)

    @cached_property
    def component_fact(self) -> DataFrame:
        """Paid lines with one tax column per rate component."""
        return facts.component_fact(self.mapped_lines, self.lookups)

    @cached_property
    def flat_fact(self) -> DataFrame:
        """Paid lines taxed at each jurisdiction's combined rate as of the snapshot date."""
        return facts.flat_fact(self.paid_lines, self.lookups)

    @cached_property
    def audit_fact(self) -> DataFrame:
        """Vendor rows with tax backed out of their tax-inclusive prices."""
        return facts.audit_fact(self.exports, self.lookups)
