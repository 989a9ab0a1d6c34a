"""Pack small fixed-size entries into binary payloads for shuffling, with one row per batch and bucket.

With one row per entry, row overhead would be several times the entry's size and would dominate processing time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "bucket long, parcel binary"
MIN_BUCKETS = 64
# Keeps a task's memory use for one bucket to tens of megabytes, including the arrays needed for sorting.
ENTRIES_PER_BUCKET = 500_000


def choose_bucket_count(entry_count: float) -> int:
    return max(MIN_BUCKETS, math.ceil(entry_count / ENTRIES_PER_BUCKET))


def build_entries(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    entries = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        entries[name] = values
    return entries


def pack_by_bucket(entries: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one payload per bucket, preserving order. Bytes are transposed to improve compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    entry_bytes = (
        entries.view(np.uint8).reshape(-1, entries.itemsize).take(order, axis=0)
    )
    payloads = [chunk.T.tobytes() for chunk in np.split(entry_bytes, bucket_starts)[1:]]
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack(payload: bytes, kind: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(payload, np.uint8)
        .reshape(kind.itemsize, -1)
        .T.copy()
        .view(kind)
        .ravel()
    )


def unpack_all(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(kind.itemsize, -1)
        for payload in bucket["parcel"].to_pylist()
    ]
    return (
        np.hstack(byte_planes).T.copy().view(kind).ravel()
        if byte_planes
        else np.zeros(0, kind)
    )
