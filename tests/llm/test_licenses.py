from pyspark.sql import functions as F

from levymill.llm import queries
from levymill.llm.license_templates import TEMPLATES
from levymill.llm.licenses import find_license_notices
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_doc_ids, random_words
from tests.support.frames import assert_same_rows, collect_multiset, collect_by_key

MIT = TEMPLATES[0][1].strip().rstrip(".")
LICENSE_BY_STATEMENT = {
    "GNU General Public License, version 3": "GPL-3.0-only",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}


def notices(spark, texts):
    return find_license_notices(make_documents(spark, with_doc_ids(texts)))


def test_detects_every_template_with_correct_license_and_offsets(spark):
    prefix = " ".join(random_words("lead", 2000)) + " 🙂.\n"
    suffix = ".\n" + " ".join(random_words("ending", 300))
    template_texts = [
        template_text.strip().rstrip(".") for _, template_text in TEMPLATES
    ]
    result = notices(
        spark, [prefix + template_text + suffix for template_text in template_texts]
    )
    expected = [
        (n, TEMPLATES[n][0], len(prefix), len(prefix) + len(template_text), 1.0, ())
        for n, template_text in enumerate(template_texts)
    ]
    assert_same_rows(
        collect_multiset(
            result.filter("saved_bytes > 0").drop("saved_bytes", "doc_key")
        ),
        expected,
    )


def test_detects_shortest_notice_in_any_context(spark, sample_docs):
    background_texts = [
        doc["text"]
        for doc in sample_docs
        if not any(s in doc["text"] for s in LICENSE_BY_STATEMENT)
    ]
    han_chars = [chr(code) for code in range(0x4E00, 0x5E00)]
    background_texts += [
        " ".join(random_words(n, 300, *alphabet_args))
        for n in range(200)
        for alphabet_args in ([], [han_chars])
    ]
    result = notices(
        spark,
        [
            f"{text[:900]}. All rights reserved. {text[900:]}"
            for text in background_texts
        ],
    )
    assert_same_rows(
        collect_multiset(result, "doc_id"),
        [(doc_id,) for doc_id in range(len(background_texts))],
    )


def test_ignores_formatting_and_reports_wording_differences(spark):
    commented = "\n".join(f" * {line}" for line in MIT.upper().splitlines())
    reworded = MIT.replace("any person", "anyone").replace("merge, ", "")
    notices_by_doc = {
        row.doc_id: row for row in notices(spark, [commented, reworded]).collect()
    }
    assert (notices_by_doc[0].license, notices_by_doc[0].differences) == ("MIT", [])
    assert list(map(tuple, notices_by_doc[1].differences)) == [
        ("any person", "anyone"),
        ("merge", ""),
    ]


def test_rejects_similar_text_with_different_meaning(spark):
    texts = [
        MIT.replace("is hereby", "is not hereby"),
        "Released under the Zlib License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 3.0.",
        "She lost her driving licence and asked for permission to copy the form.",
    ]
    assert not collect_multiset(notices(spark, texts), "doc_id", "license")


def test_detects_each_repeated_notice_exactly_once(spark):
    result = notices(spark, [f"{MIT}. All rights reserved. " * 30])
    assert collect_multiset(result, "license", F.size("differences")) == {
        ("MIT", 0): 30,
        ("LicenseRef-All-Rights-Reserved", 0): 30,
    }


def test_edge_case_rows_and_empty_table(spark, no_docs):
    docs = make_documents(spark, EDGE_CASE_ROWS + [(None, "under the MIT licence")] * 2)
    assert collect_multiset(find_license_notices(docs), "doc_id", "license") == {
        (None, "MIT"): 2
    }
    assert not collect_multiset(find_license_notices(no_docs))


def test_query_returns_exactly_the_stated_licenses(spark, medium_dir, sample_docs):
    expected = {
        doc["doc_id"]: ",".join(
            sorted(v for k, v in LICENSE_BY_STATEMENT.items() if k in doc["text"])
        )
        for doc in sample_docs
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.document_licenses(spark, medium_dir), "doc_id", "licenses"
        )
        == expected
    )
