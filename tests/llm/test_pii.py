"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from levymill.errors import InputError
from levymill.llm import boosting, queries
from levymill.llm.pii import find_pii, fit_pii_model, redact_pii
from levymill.llm.pii_examples import (
    DEFAULT_EXAMPLE_COUNT,
    generate_synthetic_annotations,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_doc_ids
from tests.support.frames import collect_multiset, collect_by_key, make_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and luhn % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_annotations(spark))


def redacted(spark, model, texts):
    text_by_id = collect_by_key(
        redact_pii(make_documents(spark, with_doc_ids(texts)), model), "doc_id", "text"
    )
    return [text_by_id[doc_id] for doc_id in range(len(texts))]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(5)
    parts = [
        "a",
        "b.c",
        "@",
        "@x.y",
        "_",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "0",
        "255",
        "256.",
        "1.2.",
    ]
    parts += [
        "4111111111111111",
        "5550123",
        "🙂",
        "é",
        "\n",
        "00000000000007",
        "9" * 12,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    for doc_id, spans in find_pii(
        make_documents(spark, with_doc_ids(texts)), model
    ).collect():
        assert [span[:3] for span in spans if span.base] == find_base_spans(
            texts[doc_id]
        ), texts[doc_id]


def test_model_adds_spans_by_format_and_context(spark, model):
    cases = {
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "or zoë@example.org.": "or [EMAIL].",
        "reach us on (303) 555-0142, please": "reach us on [PHONE], please",
        "Phone: 3035550142": "Phone: [PHONE]",
        "paid with 4111 1111 1111 1112 twice": "paid with [CARD] twice",
        "two 4111111111111111 4111111111111112 cards": "two [CARD] [CARD] cards",
        "cheap$$$ 4111111111111112$$$": "cheap$$$ [CARD]$$$",
        "SSN 000123456 and 000-12-3456": "SSN [SSN] and [SSN]",
        "from 2001:db8::8a2e:370:7334 on": "from [IP] on",
        "IBAN DE00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
        "\ufeff🙂 a@b.co\ufeff é 192.0.2.1": "\ufeff🙂 [EMAIL]\ufeff é [IP]",
    }
    assert redacted(spark, model, list(cases)) == list(cases.values())


def test_hard_negatives_are_not_redacted(spark, model):
    texts = [
        "Order 3035550142 was sent on 2024-03-15 at 14:05:59.",
        "Tracking number: 4111111111111112",
        "Pi is 3.14159265 and the town had 1.234.567 people in 1990-2020.",
        "ISBN 978-3-161-48410-0, version 2.0, see the page at example.com",
        "Figures for 2018 2019 2020 2021 follow.",
    ]
    assert redacted(spark, model, texts) == texts


def test_sixteen_digits_with_unknown_issuer_are_redacted_only_in_card_context(
    spark, model
):
    numbers = [
        "0300200400900449",
        "1219000112000716",
        "8490000829000200",
        "9999000099990001",
    ]
    assert not any(map(is_card, numbers))
    neutral_texts = [f"the meter showed {number} that day" for number in numbers]
    card_texts = [f"card number is {number}" for number in numbers]
    assert (
        redacted(spark, model, neutral_texts + card_texts)
        == neutral_texts + ["card number is [CARD]"] * 4
    )


def test_precision_and_recall_on_holdout_set(spark, model):
    holdout = generate_synthetic_annotations(
        spark, DEFAULT_EXAMPLE_COUNT + 1500
    ).collect()[DEFAULT_EXAMPLE_COUNT:]
    predictions = find_pii(
        make_documents(spark, with_doc_ids(row.text for row in holdout)), model
    ).collect()
    flagged_ids = {doc_id for doc_id, spans in predictions if spans}
    model_flagged_ids = {
        doc_id for doc_id, spans in predictions if any(not span.base for span in spans)
    }
    true_pii_ids = {doc_id for doc_id, row in enumerate(holdout) if row.spans}
    assert len(flagged_ids & true_pii_ids) >= 0.97 * len(true_pii_ids)
    assert len(model_flagged_ids & true_pii_ids) >= 0.97 * len(model_flagged_ids)


def test_long_runs_and_many_spans(spark, model):
    runs = ["7" * 100_000, "1 " * 9000, "a" * 100_000 + "@", "@" + "a." * 50_000]
    assert redacted(spark, model, [*runs, "é a@b.co," * 5000]) == [
        *runs,
        "é [EMAIL]," * 5000,
    ]


def test_edge_case_rows_and_empty_table(spark, model, odd_docs, no_docs):
    assert collect_multiset(redact_pii(odd_docs, model, "n_chars")) == collect_multiset(
        odd_docs
    )
    assert collect_multiset(find_pii(odd_docs, model), "spans") == {
        ((),): len(EDGE_CASE_ROWS)
    }
    assert not collect_multiset(find_pii(no_docs, model))
    duplicates_df = make_documents(spark, [(None, "to someone@example.org")] * 2)
    assert collect_multiset(
        redact_pii(duplicates_df, model, "n_chars"), "text", "n_chars"
    ) == {("to [EMAIL]", 10): 2}


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(InputError):
        fit_pii_model(generate_synthetic_annotations(spark, 0))


def test_trees_are_calibrated_and_spark_margins_match_numpy(spark):
    rng = np.random.default_rng(6)
    features = rng.integers(0, 4, (4000, 3))
    true_probs = np.where((features[:, 0] > 1) ^ (features[:, 1] > 2), 0.8, 0.1)
    labels = (rng.random((2, 4000)) < true_probs).astype(int)
    weights = np.ones(4000)
    trees = boosting.fit_trees(features, labels[0], weights, n_trees=5, depth=2)
    scale, shift = boosting.fit_calibration(trees.margins(features), labels[1], weights)
    assert (
        np.abs(
            boosting.sigmoid(scale * trees.margins(features) + shift) - true_probs
        ).mean()
        < 0.03
    )

    features_df = make_df(
        spark, "n long, features array<int>", *with_doc_ids(features[:50].tolist())
    )
    margins = collect_by_key(
        features_df.withColumn("margin", trees.margin(F.col("features"))), "n", "margin"
    )
    assert [margins[n] for n in range(50)] == pytest.approx(
        trees.margins(features[:50])
    )


def test_query_preserves_base_spans_without_python_udfs(spark, medium_dir, sample_docs):
    result = queries.summarize_pii(spark, medium_dir)
    summary_by_id = collect_by_key(result, *result.columns)
    for doc in sample_docs:
        spans = find_base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = summary_by_id[doc["doc_id"]]
        assert counts == [
            sum(span[0] == pii_type for span in spans) for pii_type in RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(all_spans.split(","))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
