"""Archive fixity tests. All archive corruption here is introduced deliberately by the tests."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from levymill.llm import fixity, warc
from tests.llm.corpus import random_words
from tests.support.frames import assert_same_rows, collect_multiset, make_df

CAPTURED_AT = datetime(2025, 5, 1, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string, archive string"


def record(record_id, text=None):
    block = (text or " ".join(random_words(record_id, 400))).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def trees(spark, folder, archives):
    for name, records in archives.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"".join(records))
    return fixity.build_merkle_trees(spark, str(folder))


def flip_middle_bit(content):
    middle = len(content) // 2
    return content[:middle] + bytes([content[middle] ^ 1]) + content[middle + 1 :]


def test_pages_round_trip_through_warc(spark, tmp_path):
    long_text = " ".join(random_words("page", 300_000))
    rows = [
        (1, "http://a.example/x?y=1", "é\r\n\r\nWARC/1.1\r\n"),
        (2, None, None),
        (3, "u", long_text),
    ]
    rows += [(None, "http://a.example/a b\r\n", "")] * 2
    pages = make_df(spark, PAGE_SCHEMA, *[(*row, "clash") for row in rows]).coalesce(1)
    folder = str(tmp_path / "with space")
    manifest = warc.write_archives(pages, folder, CAPTURED_AT, archive_bytes=400)
    assert collect_multiset(manifest, "n_records") == {(2,): 2, (1,): 1}

    expected = [(url, html.encode()) for _, url, html in (rows[0], rows[2])]
    expected += [(warc.DEFAULT_URL, b"")] + [("http://a.example/a%20b%0D%0A", b"")] * 2
    assert_same_rows(
        collect_multiset(warc.read_records(spark, folder), "url", "content"), expected
    )
    first_archive = gzip.decompress(
        (tmp_path / "with space" / manifest.first().archive).read_bytes()
    )
    assert first_archive.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, folder, CAPTURED_AT)


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    uncompressed = [record(record_id) for record_id in range(200)]
    compressed = [gzip.compress(record_bytes) for record_bytes in uncompressed]
    trusted = {
        "same.warc.gz": compressed,
        "sub/flipped.warc.gz": compressed,
        "altered.warc": uncompressed,
        "cut.warc.gz": compressed[:4],
        "grown.warc": uncompressed[:2],
        "shifted.warc": uncompressed[:3],
        "lost.warc": uncompressed[:1],
    }
    replica = {
        "same.warc.gz": compressed,
        "sub/flipped.warc.gz": [
            *compressed[:150],
            flip_middle_bit(compressed[150]),
            *compressed[151:],
        ],
        "altered.warc": [
            *uncompressed[:70],
            flip_middle_bit(uncompressed[70]),
            *uncompressed[71:],
        ],
        "cut.warc.gz": [*compressed[:2], compressed[2][:100]],
        "grown.warc": uncompressed[:3],
        "shifted.warc": [uncompressed[0], record(1, "shorter"), uncompressed[2]],
        "lost.warc": [],
    }
    findings = fixity.audit(
        trees(spark, tmp_path / "a", trusted), trees(spark, tmp_path / "b", replica)
    )

    def make_finding(archive, record_id, finding):
        records = compressed if archive.endswith(".gz") else uncompressed
        return archive, sum(map(len, records[:record_id])), finding, f"<{record_id}>"

    assert_same_rows(
        collect_multiset(findings, "archive", "offset", "finding", "record_id"),
        [
            ("same.warc.gz", 0, "intact", None),
            make_finding("sub/flipped.warc.gz", 150, "unreadable"),
            make_finding("altered.warc", 70, "altered"),
            make_finding("cut.warc.gz", 2, "unreadable"),
            make_finding("cut.warc.gz", 3, "missing"),
            make_finding("grown.warc", 2, "unexpected"),
            make_finding("shifted.warc", 1, "altered"),
            make_finding("shifted.warc", 2, "moved"),
            make_finding("lost.warc", 0, "missing"),
        ],
    )


def test_audit_skips_matching_subtrees(spark, tmp_path):
    records = [record(record_id) for record_id in range(200)]
    trusted = trees(spark, tmp_path / "a", {"x.warc": records})
    replica = trees(
        spark, tmp_path / "b", {"x.warc": [flip_middle_bit(records[0]), *records[1:]]}
    )
    is_masked = (F.col("level") == fixity.RECORD_LEVEL) & (F.col("parent") > 0)
    masked_replica = replica.withColumn("sha256", F.when(~is_masked, F.col("sha256")))
    assert collect_multiset(
        fixity.audit(trusted, masked_replica), "offset", "finding"
    ) == {(0, "altered"): 1}


def test_empty_input_produces_no_findings(spark, tmp_path):
    folder = str(tmp_path / "none")
    assert not collect_multiset(
        warc.write_archives(make_df(spark, PAGE_SCHEMA), folder, CAPTURED_AT)
    )
    empty_dir_trees, missing_dir_trees = (
        fixity.build_merkle_trees(spark, path)
        for path in (str(tmp_path), f"{folder}/x")
    )
    assert not collect_multiset(fixity.audit(empty_dir_trees, missing_dir_trees))
