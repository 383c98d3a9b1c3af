"""Tests that processing cost scales with new data, not with history or duplicate group size."""

import os
from datetime import date, datetime, timedelta
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from levymill import layouts, storage
from levymill.operators import near_text
from levymill.plans.books import Books
from levymill.reports import completeness
from levymill.sinks.versioned import COMPACTION_FAN_IN, VersionedTable
from levymill.streaming import copy_guard, feeds, totals
from tests.support.frames import (
    make_arrow_table,
    collect_multiset,
    make_df,
    make_input_df,
)
from tests.support.work import recorded_work

RECEIVED_AT = datetime(2025, 1, 1)
# Vectored reads bypass the file system's counters, and read-ahead inflates them.
EXACT_IO_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "512",
}


def order(key):
    return {
        "sku": f"new {key}",
        "txn_status": "PAID",
        "source_file": f"{key}",
        "received_at": RECEIVED_AT,
    }


def export(key):
    return {"device_id": f"{key}", "order_date": date(2025, 1, 1) + timedelta(key % 90)}


def file(key):
    return {
        "file_path": f"Order details_{key}",
        "received_at": RECEIVED_AT,
        "file_bytes": b"%d" % key,
    }


def guard(files, _, out):
    return copy_guard.deduplicate_file_stream(files, out)


def get_total_io_bytes(spark):
    counters = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    return sum(
        counter.getBytesRead() + counter.getBytesWritten() for counter in counters
    )


@pytest.mark.parametrize(
    ("job", "layout", "row"),
    [
        (totals.update_exception_queue, layouts.ORDERS, order),
        (totals.update_coverage_alerts, layouts.ORDERS, order),
        (totals.update_device_days, layouts.DEVICE_EXPORTS, export),
        (guard, layouts.IMPORT_FILES, file),
    ],
)
def test_micro_batch_io_does_not_scale_with_history(
    spark, small_dir, tmp_path, monkeypatch, configure, job, layout, row
):
    configure(EXACT_IO_METRICS_CONF)
    monkeypatch.setattr(storage, "shared_folder", lambda _: f"{tmp_path}/shared")
    batch_sizes = [10_000, 2, 2, 90_000, 2, 2]
    first_key = 0
    io_bytes = []
    scratch_counts = []
    (tmp_path / "landing").mkdir()
    for index, size in enumerate(batch_sizes):
        table = make_arrow_table(
            layout, *map(row, range(first_key, first_key := first_key + size))
        )
        pq.write_table(table, tmp_path / f"landing/{index}.parquet")
        os.utime(tmp_path / f"landing/{index}.parquet", (1_700_000_000 + index,) * 2)

    def for_each_batch_with_metrics(stream, out, handler):
        def measure_batch(batch_df, batch_id):
            bytes_before = get_total_io_bytes(spark)
            scratch_counts.append(
                storage.count_glob_matches(spark, f"{storage.shared_folder(spark)}/*")
            )
            handler(batch_df, batch_id)
            io_bytes.append(get_total_io_bytes(spark) - bytes_before)

        feeds.for_each_batch(stream, out, measure_batch)

    for module in (totals, copy_guard):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_with_metrics)
    stream_df = feeds.read_parquet_stream(
        spark, f"{tmp_path}/landing", layout, files_per_batch=1
    )
    result_df = job(stream_df, Books.open(spark, small_dir).lookups, f"{tmp_path}/out")

    assert result_df.count() >= sum(batch_sizes)
    assert (
        0 < median(io_bytes[4:]) < 3 * median(io_bytes[1:3])
    ), "the history grew tenfold in between"
    assert len(set(scratch_counts)) == 1


def test_appended_folders_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    batch_count = 2 * COMPACTION_FAN_IN + 1
    for batch_id in range(batch_count):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch {batch_id}"
        )
    assert len(table.latest().folders) == 3
    assert collect_multiset(table.read()) == collect_multiset(spark.range(batch_count))


def test_identical_files_are_deduplicated_before_comparison(spark):
    lines_df = spark.range(60_000).select(
        *[
            (F.col("id") % 20).cast("string").alias(name)
            for name in completeness.LINE_CONTENT_COLUMNS
        ],
        F.floor(F.col("id") / 20).cast("string").alias("source_file"),
        F.lit(RECEIVED_AT).alias("received_at"),
    )
    files_df, duplicates_df = completeness._find_duplicate_content(lines_df, 80)
    assert (files_df.count(), duplicates_df.count()) == (3_000, 1)


def make_orders_from_files(spark, files):
    """Create order lines whose content differs only by SKU, from files received in the given order."""
    lines = [
        {"sku": sku, "source_file": name, "received_at": RECEIVED_AT + timedelta(day)}
        for day, (name, skus) in enumerate(files.items())
        for sku in skus
    ]
    return make_input_df(spark, layouts.ORDERS, *lines)


def test_find_resent_files_scans_input_once(spark):
    files = {f"week {week}": [f"{week} {n}" for n in range(1_000)] for week in range(5)}
    orders_df = storage.materialize(
        make_orders_from_files(spark, files | {"again": files["week 0"][:900]})
    )
    with recorded_work(spark) as metrics:
        actual = collect_multiset(completeness.find_resent_files(orders_df))
    assert actual == {("again", "week 0", 900, 900, False): 1}
    assert metrics.rows_read // orders_df.count() == 1


def test_find_resent_files_handles_null_and_duplicate_lines(spark):
    files = {
        "first": [None, "", *"abc"],
        "same": [*"cba", "", None],
        "one twice": [None, None, "", *"abc"],
        "four of five": [None, *"abc", "x"],
        "three of four": [*"abc", "y"],
        "unrelated": ["z", "z"],
        None: [*"abc"],
    }
    assert sorted(
        collect_multiset(
            completeness.find_resent_files(make_orders_from_files(spark, files))
        ).elements()
    ) == [
        ("four of five", "first", 5, 4, False),
        ("four of five", "one twice", 5, 4, False),
        ("four of five", "same", 5, 4, False),
        ("one twice", "first", 5, 5, False),
        ("one twice", "same", 5, 5, False),
        ("same", "first", 5, 5, True),
    ]
    assert completeness.find_resent_files(make_orders_from_files(spark, {})).isEmpty()


def test_blocking_key_rows_do_not_include_full_text(spark):
    texts_df = make_df(
        spark, "owner long, bucket int, core string", (1, 0, "long text " * 205)
    )
    keys_df = near_text._keys(
        near_text._assign_core_ids(texts_df), near_text.DEFAULT_PIECES, (-1, 0, 1)
    )
    assert max(len(str(key)) for key in collect_multiset(keys_df)) < 100
