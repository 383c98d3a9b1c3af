"""Test that corpus queries return one row per document for edge-case and empty inputs."""

import pytest

from levymill.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support.frames import assert_same_rows, collect_multiset, make_df


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.benchmark_overlap,
        queries.predicted_languages,
        queries.document_licenses,
        queries.language_model_scores,
    ],
)
def test_returns_one_non_null_result_per_document(spark, tmp_path, query, rows):
    labelled_rows = [(*row, "en") for row in rows]
    make_documents(spark, labelled_rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_df(
        spark, "item_id long, text string", (1, "few words"), (None, None)
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = list(collect_multiset(query(spark, str(tmp_path))).elements())
    assert_same_rows(
        [row[0] for row in result if None not in row[1:]], [row[0] for row in rows]
    )
