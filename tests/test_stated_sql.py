"""Test that queries with reference SQL match its results, including on edge-case rows."""

from collections import defaultdict
from itertools import pairwise

import pytest

from levymill.queries import get_named_queries, build_standalone_sql
from tests.support.frames import assert_same_rows, collect_multiset, open_duckdb

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def connection(awkward_dir):
    return open_duckdb(awkward_dir)


def test_release_reproduction_matches_sql_as_of_signoff(spark, awkward_dir):
    quarter, signoff_date = "2025_Q3", "2025-10-20"

    def compute_tax(**cutoff_columns):
        connection = open_duckdb(awkward_dir)
        for table, date_column in cutoff_columns.items():
            relation = connection.read_parquet(f"{awkward_dir}/{table}.parquet")
            relation.filter(
                f"{date_column} IS NULL OR {date_column}::DATE <= '{signoff_date}'"
            ).create_view(table)
        sql = f"""
            SELECT jurisdiction_code, sum(sales_tax_computed) FROM taxed_exports
            WHERE filing_period = '{quarter}' GROUP BY ALL
        """
        return defaultdict(int, connection.sql(build_standalone_sql(sql)).fetchall())

    export_cutoff = {"device_exports": "received_at"}
    policy_cutoff = {"policy_sheet": "last_updated"}
    totals = [
        compute_tax(**export_cutoff, **policy_cutoff, product_catalog="listed_on"),
        compute_tax(**export_cutoff, **policy_cutoff),
    ]
    totals += [compute_tax(**export_cutoff), compute_tax()]
    expected = [
        (
            code,
            totals[0][code],
            *[curr[code] - prev[code] for prev, curr in pairwise(totals)],
            totals[-1][code],
        )
        for code in totals[-1]
    ]
    report_df = QUERIES["release_reproduction"](spark, awkward_dir)
    release_df = report_df.filter(
        f"filing_period = '{quarter}' AND signoff_date = '{signoff_date}'"
    )
    assert_same_rows(
        collect_multiset(release_df, "jurisdiction_code", *report_df.columns[5:]),
        expected,
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
