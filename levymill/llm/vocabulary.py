"""Loader for published byte-level vocabularies, stored as one base64 token and rank per line."""

import base64
import hashlib
import os
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import SparkSession

from levymill import storage
from levymill.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BYTE_BPE = "byte_bpe_multi_50k.tiktoken"

# Limit the vocabulary size because every task receives a copy.
MAX_VOCAB_SIZE = 1_000_000


class Vocabulary(NamedTuple):
    """Token ranks, which also serve as token ids. ``version`` changes whenever the ranks do."""

    ranks: dict[bytes, int]
    version: str


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Vocabulary:
    """Read a rank file from ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    if directory is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InputError(
                f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
            )
        directory = os.environ[TOKENIZER_DIR_ENV_VAR]
        directory = (
            directory if "://" in directory else f"file://{os.path.abspath(directory)}"
        )
    content = storage.read_text(spark, f"{directory}/{filename}")
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if len(ranks) > MAX_VOCAB_SIZE:
        raise InputError(f"{filename} has more than {MAX_VOCAB_SIZE} tokens")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(f"{filename} lacks a token for some single byte")
    checksum = hashlib.sha256(content.encode()).hexdigest()[:12]
    return Vocabulary(ranks, f"{PurePosixPath(filename).stem}@{checksum}")
