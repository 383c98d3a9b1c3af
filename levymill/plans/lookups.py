"""Lookup tables, each reshaped so that a sale joins to at most one row."""

import logging
from collections.abc import Callable
from copy import copy
from functools import cached_property, partial, wraps
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill import layouts
from levymill.operators import catalog, placements, policy, rates, sku_classes
from levymill.operators.joins import materialize_lookup
from levymill.session import run_concurrently
from levymill.settings import DEFAULT_SETTINGS, Settings
from levymill.sources.tables import Tables
from levymill.storage import materialize

log = logging.getLogger(__name__)


def _cached_lookup(build: Callable[["Lookups"], DataFrame]) -> cached_property:
    """Cache a lookup on first access, materializing it unless its sources are very small."""
    return cached_property(
        wraps(build)(lambda lookups: materialize_lookup(build(lookups)))
    )


class Lookups:
    """Lookup tables joined to sales. Each lookup's inputs are loaded only when it is used."""

    def __init__(self, tables: Tables, settings: Settings = DEFAULT_SETTINGS):
        self.tables = tables
        self.settings = settings

    def frozen(self, *names: str) -> Self:
        """Return a copy with the named lookups eagerly materialized in the shared folder.

        Intended for jobs that join them repeatedly, such as streaming jobs: each lookup is computed
        once, and changes to its inputs cannot affect the results mid-run.
        """
        dfs = [getattr(self, name) for name in names]
        snapshots = run_concurrently(
            dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
        )
        return self.replaced(**dict(zip(names, snapshots, strict=True)))

    def replaced(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named lookups replaced by the given DataFrames."""
        lookups = copy(self)
        vars(lookups).update(overrides)
        return lookups

    @_cached_lookup
    def sku_classes(self) -> DataFrame:
        """Class and taxability per SKU, from the SKU sheet."""
        return sku_classes.sku_classes(self.tables[layouts.TAX_CLASSES])

    @_cached_lookup
    def stays(self) -> DataFrame:
        """Disjoint placement intervals per device. ZIP fallback needs the jurisdictions table."""
        use_zip_fallback = self.settings.allow_zip_fallback
        if use_zip_fallback and layouts.JURISDICTIONS not in self.tables:
            log.warning(
                "There is no list of jurisdictions, so ZIPs cannot stand in for codes"
            )
            use_zip_fallback = False
        jurisdictions = self.tables[layouts.JURISDICTIONS] if use_zip_fallback else None
        return placements.build_device_intervals(
            self.tables[layouts.MACHINE_MAP], jurisdictions
        )

    @cached_property
    def jurisdiction_names(self) -> DataFrame:
        """Jurisdiction names by code. Empty if the jurisdictions table is missing."""
        if layouts.JURISDICTIONS not in self.tables:
            null_name = F.lit(None).cast("string").alias("jurisdiction_name")
            return (
                self.tables[layouts.RATES]
                .select("jurisdiction_code", null_name)
                .limit(0)
            )
        return self.tables[layouts.JURISDICTIONS].select(
            "jurisdiction_code", "jurisdiction_name"
        )

    @cached_property
    def rate_timeline(self) -> DataFrame:
        """State, local and total rate per jurisdiction and date segment."""
        return rates.rate_timeline(self.tables[layouts.RATES])

    @cached_property
    def _segment_rows(self) -> DataFrame:
        return rates.join_segment_rates(self.rate_timeline, self.tables[layouts.RATES])

    @cached_property
    def component_rates(self) -> DataFrame:
        """Each segment's rates by tax return component."""
        return rates.rates_by_return_component(self._segment_rows)

    @cached_property
    def split_weights(self) -> DataFrame:
        """Weights for allocating a line's tax across each segment's components."""
        return rates.split_weights(self._segment_rows)

    @cached_property
    def waived_rates(self) -> DataFrame:
        """The rates that jurisdictions waive, per segment and product class."""
        return rates.waived_rates(
            self._segment_rows, self.tables[layouts.JURISDICTIONS]
        )

    @_cached_lookup
    def catalog(self) -> DataFrame:
        """The current catalog record for each SKU."""
        return catalog.get_current_catalog(self.tables[layouts.CATALOG])

    @cached_property
    def policy_revisions(self) -> DataFrame:
        """Policy revision history per product class."""
        return policy.policy_revisions(self.tables[layouts.POLICY])

    @cached_property
    def class_policy(self) -> DataFrame:
        """Current taxability per product class."""
        return policy.get_current_policy(self.policy_revisions)

    @_cached_lookup
    def sku_taxability(self) -> DataFrame:
        """Taxability per catalog SKU, resolved from a ruling, product rule or class policy."""
        rules = self.tables[layouts.PRODUCT_RULES]
        return policy.sku_taxability(self.catalog, rules, self.class_policy)
