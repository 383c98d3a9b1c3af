"""Incremental loading of the component fact table from a stream of order lines."""

from pyspark.sql import DataFrame

from levymill.functions.periods import filing_period
from levymill.plans import facts
from levymill.plans.lookups import Lookups
from levymill.streaming.feeds import run_available_now


def append_to_fact(orders: DataFrame, lookups: Lookups, out: str) -> DataFrame:
    """Compute tax on new order lines, append them to ``<out>/fact`` and return the full table.

    The table is partitioned by filing period and the query is stateless. Spark's file sink commits
    each batch's files to a metadata log that readers use, so each line is counted exactly once
    even if a batch is interrupted and replayed.
    """
    lookups = lookups.frozen(*facts.COMPONENT_LOOKUPS)
    line_id_col, *value_cols = facts.COMPONENT_COLUMNS
    fact_df = facts.component_fact(
        facts.build_mapped_sales(orders, lookups), lookups
    ).select(
        line_id_col,
        "source_file",
        filing_period("txn_date", lookups.settings.filing_frequency).alias(
            "filing_period"
        ),
        *value_cols,
    )
    path = f"{out}/fact"
    writer = (
        fact_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy("filing_period")
    )
    run_available_now(writer, out)
    return (
        orders.sparkSession.read.schema(fact_df.schema)
        .parquet(path)
        .select(fact_df.columns)
    )
