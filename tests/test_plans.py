"""Test the physical plan properties that the library relies on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from levymill import storage
from levymill.functions.text import WHITE_SPACE
from levymill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from levymill.plans.books import Books
from levymill.queries import facts, feeds, filing, sign_off, get_query_sql, tax_steps
from levymill.sinks.results import write_table
from levymill.sources.imports import import_manifest
from tests.support.frames import assert_matches_sql, open_duckdb

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().replace(WHITE_SPACE, " ")


def get_operators_above_scan(plan, table_name):
    """Return the operator names on the path from the plan root to the table's scan."""
    path = []
    for line in plan.splitlines():
        indent = re.match(r"[ :+-]*", line).end()
        path = [(depth, node) for depth, node in path if depth < indent] + [
            (indent, line[indent:])
        ]
        if "FileScan" in line and table_name in line:
            return [node.split()[0] for _, node in path]
    raise AssertionError(f"the plan does not scan {table_name}")


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("fact", "feed"),
    [
        ("filing_fact", "order_details"),
        ("component_fact", "order_details"),
        ("flat_fact", "order_details"),
        ("audit_fact", "device_exports"),
    ],
)
def test_fact_plans_avoid_sales_shuffles_and_python_udfs(spark, small_dir, fact, feed):
    plan = get_physical_plan(getattr(Books.open(spark, small_dir), fact))
    operators = get_operators_above_scan(plan, feed)
    assert "BroadcastHashJoin" in operators
    assert not [operator for operator in operators if "Exchange" in operator]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_pivot_shuffles_order_lines_once(spark, small_dir):
    plan = get_physical_plan(tax_steps.pivot_components(spark, small_dir))
    assert get_operators_above_scan(plan, "order_details").count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(line_id#\w+, \d+\).*\n.*partial_sum", plan
    )


def test_summary_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(filing.tax_owed_by_jurisdiction(spark, small_dir))
    (read_schema,) = re.findall(r"order_details.*ReadSchema: struct<(.*)>", plan)
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == ["txn_date", "device_number", "sku", "net_sales", "txn_status"]


def test_manifest_scans_files_once(spark, small_dir):
    plan = get_physical_plan(import_manifest(Books.open(spark, small_dir).files))
    assert len(re.findall("FileScan.*file_bytes", plan)) == 1


def test_lookup_is_materialized_and_size_check_triggers_no_job(
    spark, small_dir, configure
):
    configure({BROADCAST_LIMIT_SETTING: "100000"})
    lookups = Books.open(spark, small_dir).lookups
    tracker = spark.sparkContext.statusTracker()
    assert "machine_map" not in get_physical_plan(lookups.stays)
    last_job_id = max(tracker.getJobIdsForGroup())
    assert fits_broadcast(lookups.stays)
    assert max(tracker.getJobIdsForGroup()) == last_job_id


def test_period_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(feeds.local_date_filter(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(sold_at", plan)


@pytest.mark.parametrize("query", [filing.device_sales_ranking, sign_off.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_dir))
    )


def test_broadcast_requires_known_size_within_limit(spark, small_dir, configure):
    intervals_df = Books.open(spark, small_dir).lookups.stays
    assert fits_broadcast(intervals_df)
    assert not fits_broadcast(spark.sparkContext.emptyRDD().toDF("of_unknown_size int"))
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert not fits_broadcast(intervals_df)


def test_broadcast_limit_applies_to_uncompressed_size(spark, configure):
    lookup_df = storage.materialize(
        spark.range(2_000).withColumn("note", F.lit("x" * 1_000))
    )
    configure({BROADCAST_LIMIT_SETTING: "1000000"})
    assert storage.estimate_source_bytes(lookup_df) < 100_000
    assert not fits_broadcast(lookup_df)
    assert fits_broadcast(lookup_df.drop("note"))


@pytest.mark.parametrize(
    "query", [facts.component_split, sign_off.collected_vs_computed]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, query
):
    configure(NO_BROADCAST_CONF)
    result_df = query(spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(
        result_df, open_duckdb(awkward_dir), get_query_sql(query.__name__)
    )


@pytest.fixture
def skewed_join(spark, configure):
    """Return a factory for a shuffle join in which one key has a third of the rows.

    The lookup side is aggregated by the join key.
    """
    configure(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "64"})
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    lines_df = (
        spark.range(90_000, numPartitions=6).select("id", join_key).toDF("line_id", "k")
    )
    lookup_df = spark.range(5_000).groupBy(F.col("id").alias("k")).count()
    return lambda: lookup_join(lines_df, lookup_df, "k")


def test_hot_key_is_salted_across_partitions(skewed_join, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    partition_counts = (
        skewed_join().groupBy(F.spark_partition_id()).agg(F.sum("count")).collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == 90_000
    assert max(row_count for _, row_count in partition_counts) < 10_000


def test_aqe_splits_skewed_partition_without_replicating_other_keys(
    skewed_join, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    joined_df = skewed_join()
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(
        joined_df
    ) and "explode([0])" in get_physical_plan(joined_df)


def test_materialize_writes_to_shared_folder(spark):
    (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.shared_folder(spark).removeprefix("file:") in file


def test_cleanup_deletes_only_working_tables_in_scope(spark, tmp_path):
    outer_df = storage.materialize(spark.range(1))
    source_df = write_table(spark.range(1), tmp_path, "own")
    with storage.working_tables():
        inner_files = storage.materialize(outer_df).inputFiles()
    storage.release(source_df)
    assert not any(storage.exists(spark, file) for file in inner_files)
    assert outer_df.count() == 1 and not source_df.isEmpty()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
