"""Compute global key counts and return to each sender the totals for its own keys.

This is equivalent to an aggregation followed by a join back, for keys so numerous that one row per
key would be several times the size of the corpus. Instead, a sender's sorted keys are shuffled as
one compressed request per shard (a key range), and the response lists the totals in the same order.

Requests only compress well when they are large, so each is split at most ``fan_in`` ways. With more
senders than that, relays form an aggregation tree: each merges the requests of ``fan_in`` senders
and forwards the result. Every group therefore holds about one sender's worth of keys, and a key
shared by all senders never causes skew.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levymill.llm.words import lengths_to_offsets

# Each ``kind`` of key is counted separately. ``bits`` is the key width.
REQUEST_SCHEMA = (
    "sender long, kind long, bits long, shard long, gaps binary, counts binary"
)

_RESPONSE_SCHEMA = "sender long, kind long, shard long, totals binary"


def balanced_fan_in(n_senders: int, max_fan_in: int) -> int:
    """Return the smallest fan-in that covers all senders at the tree depth of ``max_fan_in``."""
    depth = 1
    while max_fan_in**depth < n_senders:
        depth += 1
    return next(
        fan_in for fan_in in range(1, max_fan_in + 1) if fan_in**depth >= n_senders
    )


def _compress_runs(runs: list[np.ndarray]) -> pa.Array:
    """Compress runs of mostly small 64-bit integers, one byte plane at a time."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = []
    for values in runs:
        frame = compressor.compressobj(values.nbytes)
        planes = [
            frame.compress(plane.tobytes())
            + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in values.view(np.uint8).reshape(-1, 8).T
        ]
        compressed.append(b"".join(planes) + frame.flush())
    return pa.array(compressed, pa.binary())


def _decompress_runs(column: pa.ChunkedArray) -> list[np.ndarray]:
    frames = map(zstandard.ZstdDecompressor().decompress, column.to_pylist())
    planes = (np.frombuffer(frame, np.uint8).reshape(8, -1) for frame in frames)
    return [run_planes.T.ravel().view(np.int64) for run_planes in planes]


def build_requests(
    sender: int,
    kind: int,
    bits: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
) -> pa.Table:
    """Encode a sender's sorted distinct keys of one kind and their counts as one row per shard."""
    shards = (keys >> (bits - 32)).astype(np.int64) * n_shards >> 32
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    deltas = [
        np.diff(run, prepend=0) for run in np.split(keys.view(np.int64), starts)[1:]
    ]
    metadata = {"sender": sender, "kind": kind, "bits": bits}
    columns = {
        **{name: np.full(len(starts), value) for name, value in metadata.items()},
        "shard": shards[starts],
        "gaps": _compress_runs(deltas),
        "counts": _compress_runs(np.split(counts, starts)[1:]),
    }
    return pa.table(columns)


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode one sender's responses into its key totals, ordered by kind and then by key."""
    sorted_responses = responses.sort_by(
        [("kind", "ascending"), ("shard", "ascending")]
    )
    return np.concatenate(_decompress_runs(sorted_responses["totals"]))


class _MergedRequests:
    """Several senders' requests for one shard, as distinct ``keys`` and summed ``counts``."""

    def __init__(self, requests: pa.Table):
        runs = [
            np.cumsum(deltas).view(np.uint64)
            for deltas in _decompress_runs(requests["gaps"])
        ]
        self.keys, self._places = np.unique(np.concatenate(runs), return_inverse=True)
        counts = np.concatenate(_decompress_runs(requests["counts"]))
        self.counts = np.bincount(self._places, counts).astype(np.int64)
        self._askers = requests.select(["sender", "kind", "shard"])
        self._starts = lengths_to_offsets(list(map(len, runs)))[1:-1]

    def answered(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request from the totals of ``keys``."""
        compressed_totals = _compress_runs(np.split(totals[self._places], self._starts))
        return self._askers.append_column("totals", compressed_totals)


def compute_responses(
    requests: DataFrame, n_senders: int, fan_in: int, n_shards: int
) -> DataFrame:
    """Return one response per request.

    Senders must be numbered from 0 and have built their requests with ``n_shards`` shards.
    """

    def sum_counts(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        return merged.answered(merged.counts)

    def forward_requests(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        metadata = [group[name][0].as_py() for name in ("relay", "kind", "bits")]
        return build_requests(*metadata, merged.keys, merged.counts, n_shards * fan_in)

    def distribute_totals(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(group).answered(decode_totals(responses))

    if n_senders <= fan_in:
        return requests.groupBy("kind", "shard").applyInArrow(
            sum_counts, _RESPONSE_SCHEMA
        )
    group_cols = ["relay", "kind", "shard"]
    relay = F.floor(F.col("sender") / fan_in)
    relays = (
        requests.withColumn("relay", relay)
        .repartition(*group_cols)
        .groupBy(*group_cols)
    )
    forwarded = relays.applyInArrow(forward_requests, REQUEST_SCHEMA)
    responses = compute_responses(
        forwarded, ceil(n_senders / fan_in), fan_in, n_shards * fan_in
    )
    parent_shard = F.floor(F.col("shard") / fan_in)
    relay_responses = responses.withColumn("range", parent_shard).groupBy(
        "sender", "kind", "range"
    )
    return relays.cogroup(relay_responses).applyInArrow(
        distribute_totals, _RESPONSE_SCHEMA
    )
