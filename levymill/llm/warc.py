"""Write pages to WARC archives and read records from potentially corrupt archives.

Each archive is streamed record by record in a single task, on any file system PyArrow supports.
Records are stored uncompressed (``.warc``) or as individual gzip members (``.warc.gz``).
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levymill import storage
from levymill.llm.documents import limit_arrow_batch_size, sanitize_text

ARCHIVE_BYTES = 1024**3
MAX_RECORD_BYTES = 256 * 1024**2
DEFAULT_URL = "about:blank"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.")
_GZIP_WBITS = 31
_READ_BYTES = 8 * 1024
_BUFFER_BYTES = 1024**2
_RECORD_SCHEMA = """
    archive string, offset long, length long, sha256 binary, readable boolean,
    record_type string, record_id string, url string, content binary
"""


def _serialize_record(page: dict, date: str) -> bytes:
    block = page["html"].encode()
    checksum = hashlib.sha256(block).hexdigest()
    url = quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~") or DEFAULT_URL
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {url} {date} {checksum}"
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {url}\r\nWARC-Block-Digest: sha256:{checksum}\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return zlib.compress(header.encode() + block + b"\r\n\r\n", 1, _GZIP_WBITS)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC records and return one row per archive.

    ``output_dir`` must not already contain archives. Rows are not deduplicated. Null HTML is
    written as empty content, and a missing URL defaults to ``about:blank``. Each archive is moved
    to its final path only once complete, and task retries are idempotent. Empty input produces no
    archives.
    """
    spark = pages.sparkSession
    if storage.count_glob_matches(spark, f"{output_dir}/*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    root_uri = storage.qualified_uri(spark, output_dir)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        fs.create_dir(base_path)
        records = (
            _serialize_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive_index, first_record in enumerate(records):
            name = f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
            size = 0
            count = 0
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
                for record in chain([first_record], records):
                    size, count = size + archive.write(record), count + 1
                    if size >= archive_bytes:
                        break
            fs.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch(
                {"archive": [name], "n_records": [count], "n_bytes": [size]}
            )

    columns = [
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    ]
    sanitized = limit_arrow_batch_size(pages).select(*columns)
    ordered = sanitized.sortWithinPartitions(*sanitized.columns)
    manifest = ordered.mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    )
    return storage.materialize(manifest)


def _parse(stream: BinaryIO) -> dict:
    if not re.fullmatch(rb"WARC/1\.\d\r\n", stream.readline(_READ_BYTES)):
        raise ValueError("no version line")
    headers = {}
    while (line := stream.readline(_BUFFER_BYTES)) != b"\r\n":
        if not line.startswith((b" ", b"\t")):
            name, value = line.decode(errors="replace").split(":", 1)
            headers[name.lower()] = value.strip()
    length = int(headers.get("content-length", ""))
    if not 0 <= length <= MAX_RECORD_BYTES:
        raise ValueError("impossible length")
    content = stream.read(length)
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError("no end of record")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "content": content,
    }


def _decompress_gzip_member(file: BinaryIO) -> BinaryIO:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    decompressed = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        if not chunk or len(decompressed) > MAX_RECORD_BYTES:
            raise ValueError("no end of member")
        decompressed += decompressor.decompress(chunk)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return io.BytesIO(decompressed)


def _read_record_at(file: BinaryIO, offset: int) -> dict | None:
    """Read the record at ``offset`` and advance to its end, or return ``None`` if it is invalid."""
    file.seek(offset)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    try:
        return _parse(_decompress_gzip_member(file) if is_compressed else file)
    except (ValueError, zlib.error):
        return None


def _find_next_record_offset(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset of the next readable record, or ``file_size`` if there is none."""
    for start in range(offset + 1, file_size, _READ_BYTES):
        file.seek(start)
        for match in _RECORD_START.finditer(file.read(_READ_BYTES + len("WARC/1."))):
            if _read_record_at(file, start + match.start()):
                return start + match.start()
    return file_size


def _iter_byte_ranges(file: BinaryIO, file_size: int) -> Iterator[dict]:
    offset = 0
    while offset < file_size:
        record = _read_record_at(file, offset)
        end = (
            file.tell() if record else _find_next_record_offset(file, offset, file_size)
        )
        checksum = hashlib.sha256()
        file.seek(offset)
        for start in range(offset, end, _BUFFER_BYTES):
            checksum.update(file.read(min(_BUFFER_BYTES, end - start)))
        byte_range = {
            "offset": offset,
            "length": end - offset,
            "sha256": checksum.digest(),
        }
        yield {**byte_range, "readable": bool(record), **(record or {})}
        offset = end


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += row["length"] + len(row.get("content") or b"")
        if batch_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def read_records(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Read all WARC records under ``input_dir``, each with the ``sha256`` of its stored bytes.

    The rows of an ``archive`` cover each of its bytes exactly once. Corrupt byte ranges and records
    larger than ``MAX_RECORD_BYTES`` produce a row with ``readable`` set to false, and reading
    resumes at the next record. Returns an empty DataFrame if the directory does not exist.
    """
    root_uri = storage.qualified_uri(spark, input_dir)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    schema = schema if with_content else schema[:-1]
    arrow_schema = to_arrow_schema(schema)
    if not storage.exists(spark, input_dir):
        return spark.createDataFrame([], schema).limit(0)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_path = FileSystem.from_uri(root_uri)[1]
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            fs, path = FileSystem.from_uri(uri)
            archive = {"archive": path.removeprefix(base_path).lstrip("/")}
            with fs.open_input_file(path) as file:
                reader = io.BufferedReader(file, _BUFFER_BYTES)
                rows = (archive | row for row in _iter_byte_ranges(reader, file.size()))
                yield from _iter_record_batches(rows, arrow_schema)

    archive_files = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    return archive_files.select("_metadata.file_path").mapInArrow(
        read_partition, schema
    )
