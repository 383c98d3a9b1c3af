"""List and read files on executors, using any file system supported by PyArrow.

Spark's built-in listing goes through the driver and skips empty files and names that start with
"_" or ".". This module imports nothing from the package, so it can be pickled by value and sent to
executors.
"""

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

ENTRY_SCHEMA = (
    "file_path string, received_at timestamp_ntz, byte_count long, is_folder boolean"
)
FOLDERS_PER_TASK = 500

_BYTES_PER_BATCH = 16 * 1024 * 1024
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "received_at": pa.timestamp("us"),
        "byte_count": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def list_folders(
    root: str, most_folders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files breadth-first in the given folders and up to ``most_folders`` subfolders.

    Unvisited subfolders are yielded as folder entries. If the root is a file, it is the only entry.
    """
    fs, base_path = FileSystem.from_uri(root)
    base_path = base_path.rstrip("/")
    queue = deque(path for batch in batches for path in batch["file_path"].to_pylist())
    for _ in range(len(queue) + most_folders):
        if not queue:
            break
        folder, file_records = queue.popleft(), []
        root_info = fs.get_file_info(base_path) if not folder else None
        selector = FileSelector(f"{base_path}/{folder}")
        for entry in (
            [root_info]
            if root_info and root_info.is_file
            else fs.get_file_info(selector)
        ):
            if entry.type == FileType.Directory:
                queue.append(f"{folder}{entry.base_name}/")
            elif entry.is_file and not _is_checksum(entry.base_name):
                values = (
                    folder + entry.base_name,
                    entry.mtime_ns // 1000,
                    entry.size,
                    False,
                )
                file_records.append(
                    dict(zip(_ENTRY_ARROW_SCHEMA.names, values, strict=True))
                )
        yield pa.RecordBatch.from_pylist(file_records, _ENTRY_ARROW_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"file_path": f, "is_folder": True} for f in queue], _ENTRY_ARROW_SCHEMA
    )


def _is_checksum(name: str) -> bool:
    """Return whether this is a checksum sidecar file written by Hadoop's local file system."""
    return name.startswith(".") and name.endswith(".crc")


def fetch_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each ``file_path`` into a ``file_bytes`` column, limiting the output batch size."""
    fs, base_path = FileSystem.from_uri(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
            with fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                batch_slice = batch[end - len(contents) : end]
                yield batch_slice.append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
