"""Fault injection helpers for testing job recovery."""

from contextlib import contextmanager
from unittest.mock import patch

from levymill import storage


class InjectedFailure(Exception):
    """Raised by tests to simulate a job failure."""


@contextmanager
def stopping_before_publishing(table_name):
    """Inject a failure after the table's new rows are written but before they are published."""
    original_create_text = storage.create_text

    def fail_for_table(spark, path, text):
        if f"/{table_name}/versions/" in path:
            raise InjectedFailure(path)
        original_create_text(spark, path, text)

    with patch.object(storage, "create_text", fail_for_table):
        yield


def remove_last_commit(output_dir):
    """Delete a stream's latest checkpoint commit to simulate a crash before that batch committed."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
