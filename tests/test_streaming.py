"""Test that streaming results match batch results across input splits and restarts."""

import hashlib
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from levymill import layouts
from levymill.plans.books import Books
from levymill.queries import build_standalone_sql
from levymill.sinks.results import read_table
from levymill.sources.import_folder import ORDER_FILE
from levymill.streaming import feeds, totals
from levymill.streaming.copy_guard import deduplicate_file_stream
from levymill.streaming.fact import append_to_fact
from levymill.streaming.order_files import compute_tax_for_new_files
from tests.support import by_hand
from tests.support.failures import remove_last_commit, stopping_before_publishing
from tests.support.folders import (
    SAMPLE_INPUTS,
    list_parquet_files,
    write_import_files,
    write_csv_inputs,
)
from tests.support.frames import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    open_duckdb,
)


class LandingZone:
    """A streaming source directory where each new file's mtime is a month before the last."""

    def __init__(self, spark, folder, layout):
        folder.mkdir()
        self.folder = folder
        self.layout = layout
        self.count = 0
        self.feed = feeds.read_parquet_stream(spark, str(folder), layout)

    def add(self, table):
        self.count += 1
        path = self.folder / f"{self.count}.parquet"
        pq.write_table(table, path)
        mtime = 1_700_000_000 - self.count * 30 * 86_400
        os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def lookups(spark, awkward_dir):
    return Books.open(spark, awkward_dir).lookups.frozen(
        "sku_classes", "stays", "rate_timeline"
    )


@pytest.fixture
def in_two_runs(spark, awkward_dir, lookups, tmp_path):
    """Run a job on half the input, delete its last checkpoint commit, and restart with the rest."""

    def run(job, layout=layouts.ORDERS):
        table = pq.read_table(f"{awkward_dir}/{layout.name}.parquet")
        landing = LandingZone(spark, tmp_path / "landing", layout)
        output_dir = tmp_path / "out"
        landing.add(table[1::2])
        job(landing.feed, lookups, str(output_dir))
        remove_last_commit(output_dir)
        landing.add(table[::2])
        return job(landing.feed, lookups, str(output_dir))

    return run


@pytest.fixture
def exact(awkward_dir):
    return (
        lambda query: open_duckdb(awkward_dir)
        .sql(build_standalone_sql(query))
        .fetchall()
    )


def test_appends_each_line_to_fact_exactly_once(
    spark, in_two_runs, lookups, exact, tmp_path
):
    fact = in_two_runs(append_to_fact).drop("source_file", "filing_period")
    assert_same_rows(collect_multiset(fact), exact("SELECT * FROM fact_components"))

    files_before = list_parquet_files(tmp_path / "out")
    unchanged_stream = feeds.read_parquet_stream(
        spark, str(tmp_path / "landing"), layouts.ORDERS
    )
    append_to_fact(unchanged_stream, lookups, str(tmp_path / "out"))
    assert list_parquet_files(tmp_path / "out") == files_before


def test_ingests_csv_orders_after_empty_first_run(spark, lookups, tmp_path):
    header = SAMPLE_INPUTS["orders"][0]
    stream = feeds.read_csv_stream(
        spark, write_csv_inputs(tmp_path / "landing"), layouts.ORDERS, header
    )
    assert append_to_fact(stream, lookups, str(tmp_path / "out")).isEmpty()
    write_csv_inputs(tmp_path / "landing", orders=SAMPLE_INPUTS["orders"])
    fact = append_to_fact(stream, lookups, str(tmp_path / "out"))
    assert collect_multiset(fact, "filing_period") == {("2025_Q4",): 4}


def test_period_summary_counts_replayed_batch_once(in_two_runs, exact):
    expected = exact("""
        SELECT filing_period, jurisdiction_code, count(*), sum(f.net_sales),
               coalesce(sum(f.net_sales) FILTER (taxability = 'Exempt'), 0), sum(line_tax),
               max(received_at)
        FROM sales_tax_fact f JOIN order_details USING (line_id) GROUP BY ALL
    """)
    assert_same_rows(
        collect_multiset(in_two_runs(totals.update_period_summary)), expected
    )


def test_daily_device_totals_match_batch(in_two_runs, exact):
    expected = exact("""
        SELECT device_id, sale_date, count(*), sum(gross), sum(true_sales), sum(sales_tax_computed),
               coalesce(sum(tax_collected), 0)
        FROM taxed_exports GROUP BY ALL
    """)
    assert_same_rows(
        collect_multiset(
            in_two_runs(totals.update_device_days, layouts.DEVICE_EXPORTS)
        ),
        expected,
    )


def test_exception_queue_announces_each_item_once(spark, in_two_runs, exact, tmp_path):
    queue = in_two_runs(totals.update_exception_queue)
    expected = exact("""
        SELECT 'sku', sku, line_count, net_sales FROM unmapped_skus
        UNION ALL
        SELECT 'device', device_number, sum(line_count), sum(net_sales)
        FROM unmapped_devices GROUP BY device_number
    """)
    assert_same_rows(
        collect_multiset(queue, "item_kind", "item_key", "line_count", "net_sales"),
        expected,
    )
    announcements = read_table(spark, tmp_path / "out", "announcements")
    assert_same_rows(
        collect_multiset(announcements, "item_kind", "item_key"),
        [row[:2] for row in expected],
    )


def test_clears_alert_when_later_lines_restore_coverage(
    spark, lookups, exact, tmp_path
):
    ((txn_date, device, sku),) = exact("""
        SELECT txn_date::VARCHAR, device_number, sku FROM sales_tax_fact
        WHERE has_rate AND product_class IS NOT NULL LIMIT 1
    """)
    valid_line = {
        "txn_date": txn_date,
        "device_number": device,
        "sku": sku,
        "txn_status": "PAID",
    }
    valid_line["source_file"] = "cured"
    landing = LandingZone(spark, tmp_path / "landing", layouts.ORDERS)
    output_dir = str(tmp_path / "out")

    def ingest_and_collect_alerts(*lines):
        landing.add(make_arrow_table(layouts.ORDERS, *lines))
        alerts = totals.update_coverage_alerts(landing.feed, lookups, output_dir)
        return collect_by_key(alerts, "source_file", "alert")

    initial_alerts = ingest_and_collect_alerts(
        valid_line | {"sku": "unknown"}, {"source_file": "unpaid"}
    )
    assert initial_alerts == {"cured": "low_coverage", "unpaid": "empty_fact"}
    assert ingest_and_collect_alerts(*[valid_line] * 99) == {"unpaid": "empty_fact"}


def test_deduplicates_files_by_content_across_restarts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", layouts.IMPORT_FILES)
    output_dir = tmp_path / "out"

    def add_files(*files):
        rows = [
            {
                "file_path": path,
                "received_at": datetime(2025, 1, day),
                "file_bytes": content,
            }
            for path, day, content in files
        ]
        landing.add(make_arrow_table(layouts.IMPORT_FILES, *rows))

    def read_file_paths(table_name):
        return sorted(
            collect_multiset(
                read_table(spark, output_dir, table_name), "file_path"
            ).elements()
        )

    assert deduplicate_file_stream(landing.feed, str(output_dir)).isEmpty()
    a, b, c, d, e = [f"q/Order details_{letter}.csv" for letter in "abcde"]
    add_files(
        (b, 5, b"same"), (a, 5, b"same"), (c, 6, b""), ("q/notes.txt", 1, b"same")
    )
    with stopping_before_publishing("admitted"), pytest.raises(StreamingQueryException):
        deduplicate_file_stream(landing.feed, str(output_dir))
    deduplicate_file_stream(landing.feed, str(output_dir))
    remove_last_commit(output_dir)
    add_files((d, 2, b"same"), (e, 9, b"new"))
    content_registry = deduplicate_file_stream(landing.feed, str(output_dir))

    assert collect_by_key(
        content_registry, "content_hash", "byte_count", "first_path", "copy_count"
    ) == {
        hashlib.sha256(b"same").hexdigest(): (4, d, 2),
        hashlib.sha256(b"").hexdigest(): (0, c, 0),
        hashlib.sha256(b"new").hexdigest(): (3, e, 0),
    }
    assert read_file_paths("admitted") == [(a,), (c,), (e,)]
    assert read_file_paths("held_back") == [(b,), (d,)]


def test_archives_and_logs_each_new_file_once(spark, awkward_dir, lookups, tmp_path):
    files = by_hand.read_files(awkward_dir)
    output_dir = tmp_path / "out"
    input_dir = write_import_files(files[1::2], tmp_path / "Quarterly Orders")

    def run():
        file_stream = feeds.read_file_stream(
            spark, input_dir, ORDER_FILE, str(output_dir)
        )
        return compute_tax_for_new_files(file_stream, lookups, str(output_dir))

    run()
    remove_last_commit(output_dir)
    write_import_files(files[::2], tmp_path / "Quarterly Orders")
    summaries = run()

    order_files = [file for file in files if file.kind == "orders"]
    lines = [
        (
            txn_date and str(txn_date),
            *other_fields,
            str(amount),
            status,
            file.path,
            file.received_at,
        )
        for file in order_files
        for txn_date, *other_fields, amount, status in by_hand.order_lines(file.records)
    ]
    rows = [
        dict(zip(layouts.ORDERS.columns, (line_id, *line), strict=True))
        for line_id, line in enumerate(lines)
    ]
    connection = open_duckdb(awkward_dir)
    connection.from_arrow(make_arrow_table(layouts.ORDERS, *rows)).create_view(
        "order_details"
    )
    query = """
        SELECT source_file AS file_path, jurisdiction_code,
               year(received_at) || '_Q' || quarter(received_at) AS archive_folder,
               count(*) AS line_count, sum(c.net_sales)::DECIMAL(28, 2) AS net_sales,
               sum(tax_total)::DECIMAL(28, 2) AS tax_collected
        FROM fact_components c JOIN order_details USING (line_id) GROUP BY ALL
    """
    assert_matches_sql(summaries, connection, build_standalone_sql(query))

    statuses = collect_by_key(
        read_table(spark, output_dir, "run_log"), "file_path", "status"
    )
    assert set(statuses) == {file.path for file in order_files}
    assert statuses["odd/Order details_header only.csv"] == "no_paid_lines"
    assert all(
        statuses[file.path] == "failed" for file in order_files if file.records is None
    )
    assert Counter(statuses.values())["archived"] == len(
        collect_multiset(summaries, "file_path")
    )
