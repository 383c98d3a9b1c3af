"""Test the output, failure recovery and idempotency of jobs that persist tables."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from levymill import layouts, storage
from levymill.cli import main
from levymill.errors import InputError
from levymill.jobs import archive, catalog_merge, publish, refresh
from levymill.jobs.fact_store import FactStore, RateCorrection
from levymill.operators.joins import BROADCAST_LIMIT_SETTING
from levymill.plans.books import Books
from levymill.plans.facts import COMPONENT_COLUMNS, FILING_COLUMNS
from levymill.queries import filing, build_standalone_sql
from levymill.reports import feed_quality
from levymill.settings import Settings
from levymill.sinks.results import read_table
from levymill.sinks.versioned import VersionedTable
from levymill.sources.source_folder import SourceFolder
from levymill.sources.tables import Tables
from tests.support.failures import InjectedFailure, stopping_before_publishing
from tests.support.folders import (
    SAMPLE_INPUTS,
    list_parquet_files,
    read_single_csv,
    write_csv_inputs,
)
from tests.support.frames import (
    collect_multiset,
    collect_by_key,
    make_df,
    open_duckdb,
    make_input_df,
)
from tests.support.work import recorded_work


@pytest.fixture
def books(spark, small_dir):
    return Books.open(spark, small_dir)


def test_upsert_rewrites_only_affected_partitions_and_keeps_history(spark, tmp_path):
    schema = "id int, period string, tax int"
    table = VersionedTable(spark, str(tmp_path / "a table"), partition_by="period")
    initial_df = table.replace(
        make_df(spark, schema, (1, "2024", 1), (2, "2025", 2), (None, None, 3))
    )
    table.upsert(make_df(spark, schema, (4, "2025", 4), (None, None, 30)), ["id"])

    expected = {1: ("2024", 1), 2: ("2025", 2), 4: ("2025", 4), None: (None, 30)}
    assert collect_by_key(table.read(), "id", "period", "tax") == expected
    assert collect_by_key(table.read(1), "id", "tax") == {1: 1, 2: 2, None: 3}
    (reused_file,) = set(initial_df.inputFiles()) & set(table.read().inputFiles())
    assert "period=2024" in reused_file


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("1", "ShuffledHashJoin")]
)
def test_replace_and_upsert_do_not_sort(spark, tmp_path, configure, limit, join):
    configure(
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "1"}
    )
    initial_df = spark.range(100).selectExpr(
        "id", "string(id % 4) AS period", "1 AS tax"
    )
    updates_df = storage.materialize(
        initial_df.filter("id < 10").withColumn("tax", F.lit(2))
    )
    table = VersionedTable(spark, str(tmp_path), partition_by="period")
    with recorded_work(spark) as recorded:
        table.replace(initial_df)
        table.upsert(updates_df, ["id"])
    assert not [plan for plan in recorded.plans if "Sort" in plan]
    assert join in recorded.plans[-1]
    assert collect_multiset(table.read(), "tax") == {(1,): 90, (2,): 10}


@pytest.mark.parametrize("limit", ["1000000", "1"])
def test_upsert_replaces_all_rows_for_null_or_duplicate_keys(
    spark, tmp_path, configure, limit
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    schema = "id int, period string, tax int"
    unchanged_rows = [(0, "a", 0)] * 2
    replaced_rows = [(1, "a", 1), (1, "a", 2), (None, None, 3), (None, None, 4)]
    updates = [(1, "a", 10), (None, None, 30), (None, None, 30)]
    table = VersionedTable(spark, str(tmp_path), partition_by="period")
    assert table.replace(make_df(spark, schema)).isEmpty()
    table.replace(make_df(spark, schema, *unchanged_rows, *replaced_rows))
    for batch in (updates, []):
        table.upsert(make_df(spark, schema, *batch), ["id"])
        assert collect_multiset(table.read()) == collect_multiset(
            make_df(spark, schema, *unchanged_rows, *updates)
        )


@pytest.mark.parametrize("own_limit", [None, "0", "3"])
def test_write_preserves_rows_when_partitions_exceed_max_file_writers(
    spark, tmp_path, configure, own_limit
):
    configure({storage.MAX_FILE_WRITERS_KEY: own_limit} if own_limit else {})
    period = (F.col("id") % (storage.DEFAULT_MAX_FILE_WRITERS + 2)).cast("string")
    input_df = spark.range(200, numPartitions=1).withColumn("period", period)
    table = VersionedTable(spark, str(tmp_path), partition_by="period")
    assert collect_multiset(table.replace(input_df)) == collect_multiset(input_df)
    assert spark.conf.get(storage.MAX_FILE_WRITERS_KEY, None) == own_limit


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="no table"):
        table.read()
    for tag in ("first", "first", "second"):
        table.append(spark.range(1), tag)
    assert table.read().count() == 2


def test_catalog_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    entries_df = Tables.from_parquet(spark, awkward_dir)[layouts.CATALOG]
    merged_rows = collect_multiset(
        catalog_merge.rebuild_catalog(entries_df, str(tmp_path))
    )
    catalog = VersionedTable(spark, f"{tmp_path}/catalog")
    assert (
        collect_multiset(catalog_merge.merge_refresh(entries_df, catalog))
        == merged_rows
    )
    quarantined_count = read_table(spark, tmp_path, "catalog_quarantine").count()
    assert quarantined_count == entries_df.filter("sku IS NULL").count() > 0

    master_rows = collect_multiset(
        catalog_merge.publish_master_catalog(entries_df, catalog)
    )
    with stopping_before_publishing("catalog"), pytest.raises(InjectedFailure):
        catalog_merge.merge_refresh(entries_df, catalog)
    assert collect_multiset(catalog.read()) == master_rows != merged_rows


def test_restatement_matches_full_rebuild_and_rewrites_only_affected_periods(
    spark, books, tmp_path
):
    date_range = date(2025, 3, 1), date(2025, 4, 30)
    correction = RateCorrection("80104", "RTD", Decimal("0.01"), *date_range)
    rates_df = books.tables[layouts.RATES]
    store = FactStore(spark, str(tmp_path))
    before_df = store.store(books)
    with stopping_before_publishing("sales_tax_fact"), pytest.raises(InjectedFailure):
        store.restate_rates(rates_df, correction)
    assert store.fact.latest().number == 1

    store.restate_rates(rates_df, correction)
    after_df = store.fact.read()
    corrected_rates_df = rates_df.unionByName(
        make_input_df(spark, layouts.RATES, correction._asdict())
    )
    rebuilt_df = Books(
        books.tables.with_frames(jurisdiction_rates=corrected_rates_df)
    ).filing_fact
    assert collect_multiset(after_df) == collect_multiset(rebuilt_df, *FILING_COLUMNS)
    rewritten_partitions = {
        Path(file).parent.name
        for file in {*after_df.inputFiles()} - {*before_df.inputFiles()}
    }
    assert rewritten_partitions == {"filing_period=2025_Q1", "filing_period=2025_Q2"}

    rerun_df = store.restate_rates(rates_df, correction)
    assert set(collect_multiset(rerun_df, "changed_lines", "adjustment")) == {(0, 0)}
    old_tax = collect_by_key(before_df, "line_id", "line_tax")
    new_tax = collect_by_key(after_df, "line_id", "line_tax")
    changes = {
        line_id: (old_tax[line_id], new_tax[line_id])
        for line_id in old_tax
        if old_tax[line_id] != new_tax[line_id]
    }
    assert (
        collect_by_key(store.audit_trail(), "line_id", "previous_tax", "line_tax")
        == changes
        != {}
    )


def test_corrections_accumulate_and_failed_correction_is_discarded(spark, tmp_path):
    def make_correction(component, rate):
        return RateCorrection(
            "80124", component, Decimal(rate), date(2025, 1, 1), date(2026, 1, 1)
        )

    books = Books(
        SourceFolder(spark, write_csv_inputs(tmp_path / "in", **SAMPLE_INPUTS))
    )
    rates_df = books.tables[layouts.RATES]
    store = FactStore(spark, str(tmp_path / "out"))
    store.store(books)
    with stopping_before_publishing("sales_tax_fact"), pytest.raises(InjectedFailure):
        store.restate_rates(rates_df, make_correction("Abandoned", "0.5"))
    store.restate_rates(rates_df, make_correction("RTD", "0.025"))
    store.restate_rates(rates_df, make_correction("Special", "0.01"))
    assert collect_by_key(
        store.audit_trail(), "fact_version", "previous_tax", "line_tax"
    ) == {
        2: (Decimal("0.08"), Decimal("0.10")),
        3: (Decimal("0.10"), Decimal("0.11")),
    }
    assert sum(
        collect_by_key(store.fact.read(), "line_id", "line_tax").values()
    ) == Decimal("0.39")


def test_class_repair_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    books = Books.open(spark, awkward_dir)
    store = FactStore(spark, str(tmp_path))
    initial_rows = collect_multiset(store.store(books))
    with stopping_before_publishing("sales_tax_fact"), pytest.raises(InjectedFailure):
        store.repair_classes(books.lookups)
    assert collect_multiset(store.fact.read()) == initial_rows

    repaired_df = store.repair_classes(books.lookups)
    assert collect_multiset(repaired_df) == collect_multiset(
        store.repair_classes(books.lookups)
    )
    assert store.fact.latest().number == 2
    assert set(collect_multiset(repaired_df, "is_repaired")) == {(True,), (False,)}
    open_exceptions_df = read_table(spark, tmp_path, "open_exceptions")
    assert collect_multiset(open_exceptions_df, "line_id") == collect_multiset(
        repaired_df.filter("product_class IS NULL"), "line_id"
    )


def test_interrupted_refresh_resumes_and_skips_completed_tables(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path)

    def count_versions():
        table_names = [*refresh.PUBLISHED_TABLES, *refresh.QUALITY_TABLES]
        return [
            len(list(refresh.published_table(spark, output_dir, name).history()))
            for name in table_names
        ]

    with stopping_before_publishing("fact_components"), pytest.raises(InjectedFailure):
        refresh.refresh(spark, small_dir, output_dir)
    assert count_versions()[:8] == [1, 1, 1, 1, 0, 0, 0, 0]

    resumed_rows = collect_multiset(refresh.refresh(spark, small_dir, output_dir))
    assert count_versions() == [1] * 11
    assert (
        collect_multiset(refresh.refresh(spark, small_dir, output_dir)) == resumed_rows
    )
    assert count_versions() == [1] * 11

    with stopping_before_publishing("rate_timeline"), pytest.raises(InjectedFailure):
        refresh.refresh(
            spark, small_dir, output_dir, Settings(allow_zip_fallback=False)
        )
    assert count_versions()[:2] == [2, 1]


def test_refresh_validates_inputs_before_writing(spark, tmp_path):
    source_dir = write_csv_inputs(
        tmp_path / "in", **SAMPLE_INPUTS | {"machine_map": [["ZIP"]]}
    )
    with pytest.raises(
        InputError, match="machine_map lacks.*missing input: device_exports"
    ):
        refresh.refresh(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_archive_overwrites_only_selected_quarter_and_is_reproducible(
    spark, books, tmp_path
):
    archive.archive_quarters(books, str(tmp_path), "v1")
    initial_files = list_parquet_files(tmp_path)
    filtered_tables = books.tables.with_frames(
        order_details=books.tables[layouts.ORDERS].filter("device_number = '00100000'"),
        jurisdiction_rates=books.tables[layouts.RATES].filter("component = 'State'"),
    )
    archived_df = archive.archive_quarters(
        Books(filtered_tables), str(tmp_path), "v2", ["2025_Q2"]
    )
    replaced_partitions = {
        path.parent.parent.name for path in initial_files - list_parquet_files(tmp_path)
    }
    assert replaced_partitions == {"archive_folder=2025_Q2"}

    quarter_df = archived_df.filter("archive_folder = '2025_Q2'")
    ((release,),) = collect_multiset(quarter_df, "release")
    release_dir = archive.release_folder(str(tmp_path), release)
    snapshot_tables = Tables.from_parquet(spark, release_dir).with_frames(
        order_details=filtered_tables[layouts.ORDERS]
    )
    settings = Settings.from_json(Path(release_dir, "parameters.json").read_text())
    in_quarter = F.col("txn_date").between("2025-04-01", "2025-06-30")
    reproduced_df = Books(snapshot_tables, settings).component_fact.filter(in_quarter)
    assert release.startswith("v2")
    assert collect_multiset(reproduced_df, *COMPONENT_COLUMNS) == collect_multiset(
        quarter_df, *COMPONENT_COLUMNS
    )
    summary_df = spark.read.parquet(
        f"{tmp_path}/archive_folder=2025_Q2/content=summary"
    )
    assert summary_df.agg(F.sum("line_count")).first()[0] == quarter_df.count()


@pytest.fixture
def archive_sample(spark, tmp_path):
    """Return a function that archives the first sample order lines with the given dates.

    The function returns the row count for each archive partition.
    """

    def run_archive(*txn_dates, quarters=None):
        header, *lines = SAMPLE_INPUTS["orders"]
        orders = [
            header,
            *[
                [txn_date, *line[1:]]
                for txn_date, line in zip(txn_dates, lines, strict=False)
            ],
        ]
        source_dir = write_csv_inputs(
            tmp_path / "-".join(txn_dates), **SAMPLE_INPUTS | {"orders": orders}
        )
        books = Books(SourceFolder(spark, source_dir))
        archive_dir = f"{tmp_path}/archive"
        return collect_multiset(
            archive.archive_quarters(books, archive_dir, "v1", quarters),
            "archive_folder",
        )

    return run_archive


def test_archiving_new_quarter_preserves_previous_quarter(archive_sample, tmp_path):
    archive_sample("2025-09-29", "2025-09-30")
    q3_files = list_parquet_files(tmp_path / "archive/archive_folder=2025_Q3")
    assert {path.parent.name for path in q3_files} == {
        "content=fact",
        "content=summary",
    }
    assert archive_sample("2025-10-01") == {("2025_Q3",): 2, ("2025_Q4",): 1}
    assert list_parquet_files(tmp_path / "archive/archive_folder=2025_Q3") == q3_files


def test_selected_partition_is_overwritten_even_with_no_rows(archive_sample):
    assert archive_sample("unknown", "2025-10-01") == {("undated",): 1, ("2025_Q4",): 1}
    corrected_counts = archive_sample(
        "2025-10-01", "2025-10-01", quarters=["2025_Q4", "undated"]
    )
    assert corrected_counts == {("2025_Q4",): 2}
    assert not archive_sample("2025-01-01", quarters=["2025_Q4"])
    with pytest.raises(InputError, match="not a quarter"):
        archive_sample("2025-01-01", quarters=["../elsewhere"])


def test_filing_return_is_exported_per_period_for_given_frequency(
    spark, small_dir, tmp_path
):
    with pytest.raises(InputError, match="Weekly"):
        filing.filing_return(spark, small_dir, str(tmp_path), "Weekly")
    filing_df = filing.filing_return(spark, small_dir, str(tmp_path), "Annual")
    header, *rows = read_single_csv(tmp_path / "filing_return_csv/period=2025")
    assert header == filing_df.columns
    assert rows == sorted(rows, key=lambda row: row[1:3])
    assert len(rows) == filing_df.filter("filing_period = '2025'").count()


def test_incomplete_audit_rows_are_written_to_data_quality_table(
    spark, awkward_dir, tmp_path
):
    publish.publish_audit_fact(Books.open(spark, awkward_dir), str(tmp_path))
    expected_counts = open_duckdb(awkward_dir).sql(build_standalone_sql("""
            SELECT count(*) FILTER (order_date IS NULL) AS BAD_DATE,
                   count(*) FILTER (class_category IS NULL) AS NO_CLASS,
                   count(*) FILTER (a.jurisdiction_code IS NULL) AS NO_JURISDICTION,
                   count(a.jurisdiction_code || order_date) - count(valid_from) AS NO_RATE
            FROM audit_fact_rows a
            LEFT JOIN rate_timeline t ON t.jurisdiction_code = a.jurisdiction_code
                AND order_date BETWEEN valid_from AND valid_to
        """))
    reason_counts_df = (
        read_table(spark, tmp_path, "audit_fact_dq").groupBy("reason").count()
    )
    assert [
        collect_by_key(reason_counts_df, "reason", "count")
    ] == expected_counts.to_arrow_table().to_pylist()


def test_published_taxability_map_is_sorted_by_class(spark, books, tmp_path):
    publish.publish_taxability_map(books, str(tmp_path))
    keys = (
        read_table(spark, tmp_path, "taxability_map")
        .toArrow()["class_category"]
        .to_pylist()
    )
    assert keys == sorted(keys, key=lambda key: key or "")


def test_failed_acceptance_check_returns_nonzero_exit_code(spark, small_dir, tmp_path):
    assert main(["accept", "--src", small_dir, "--out", str(tmp_path)]) == 1
    assert read_table(spark, tmp_path, "acceptance_report").count() == 9


def test_missing_columns_are_errors_and_blanks_are_warnings(spark):
    tables = Tables.from_frames(
        column_map=make_df(spark, "Raw_Header string", ("SKU",), (" ",))
    )
    inputs = [layouts.COLUMN_MAP]
    findings_df = feed_quality.input_findings(
        feed_quality.blank_audit(tables, inputs), tables, inputs
    )
    assert collect_by_key(findings_df, "column_name", "severity", "finding") == {
        "target_header": ("error", "required column is missing"),
        "Raw_Header": ("warning", "1 of 2 cells are null or blank"),
    }
