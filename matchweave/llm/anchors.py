"""Split a corpus into passages so that all occurrences of a substring share a group key (`host`).

A window is a substring of the requested length. Its anchor is the minimum hash of its half-length substrings
(winnowing; Schleimer, Wilkerson and Aiken, 2003), so identical windows share an anchor and adjacent ones usually do.
A window whose anchor appears in no other document cannot be a duplicate. Every other window gets its anchor's group
key, which identifies a segment of the first document containing the anchor. This keeps a duplicated passage
together during the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchweave.llm.arrays import (
    MIX_FIRST,
    to_binary_array,
    to_byte_buffers,
    changes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from matchweave.llm.frames import cache_per_worker
from matchweave.llm.parcels import (
    PACKED_SCHEMA,
    choose_bucket_count,
    pack_by_bucket,
    build_entries,
    unpack_all,
)
from matchweave.llm.texts import BATCH_BYTES, split_batches
from matchweave.workspace import materialize

HASHED_AT_ONCE = 2**16
ANCHORS_PER_GROUP = 64
PASSAGE_WINDOWS = 2048
# Anchors found in several sampled documents are known to be shared, so they skip bucketing to avoid skew.
SAMPLE_ONE_IN = 128
SAMPLED_HOLDERS = 4
MOST_COMMON_ANCHORS = 1_000_000
NO_GROUP = -1
# Within a bucket, an anchor is identified by another 32 of its bits. A collision only makes two anchors share a group.
OCCURRENCE_DTYPE = np.dtype([("mark", "u4"), ("ordinal", "u4"), ("id", "i8")])


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same `anchor`.

    `ordinal` is the run's index within its `row`, and its windows start at offsets in [`first`, `end`).
    """

    row: np.ndarray
    ordinal: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def _window_min_hashes(padded: np.ndarray, count: int, length: int) -> np.ndarray:
    shingle_length = (length + 1) // 2
    num_shingles = length - shingle_length + 1
    span = 1
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = np.zeros(count + num_shingles - 1, np.uint64)
    for start in range(0, shingle_length, 8):
        hashes ^= words[start : start + len(hashes)] << max(
            0, 8 * (start + 8 - shingle_length)
        )
        hashes *= MIX_FIRST
        hashes ^= hashes >> 32
    while span < num_shingles:
        step = min(span, num_shingles - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Return each text's anchor runs with their offsets in `data`. Runs do not depend on adjacent texts."""
    padded = np.pad(data, (0, length + 8))
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    start_chunks = [np.zeros(0, np.int64)]
    anchor_chunks = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data), HASHED_AT_ONCE):
        min_hashes = _window_min_hashes(
            padded[offset:], min(HASHED_AT_ONCE, len(data) - offset), length
        )
        local_starts = np.flatnonzero(
            changes(min_hashes) | is_text_start[offset : offset + len(min_hashes)]
        )
        start_chunks.append(offset + local_starts)
        anchor_chunks.append(min_hashes[local_starts])
    starts, anchors = np.concatenate(start_chunks), np.concatenate(anchor_chunks)
    is_run_start = changes(anchors) | is_text_start[starts]
    starts, anchors = starts[is_run_start], anchors[is_run_start]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data))[: len(starts)], offsets[rows + 1] - length + 1
    )
    ordinals = np.arange(len(rows)) - np.searchsorted(starts, offsets)[rows]
    return AnchorRuns(
        *(
            values[starts < ends]
            for values in (rows, ordinals, starts, ends, splitmix64(anchors))
        )
    )


def _compute_group_keys(ids: np.ndarray, ordinals: np.ndarray) -> np.ndarray:
    return (
        splitmix64(
            splitmix64(np.ascontiguousarray(ids)) + ordinals // ANCHORS_PER_GROUP
        )
        & 0xFFFFFFFF
    )


def _find_common_anchors(texts: DataFrame, length: int) -> tuple[pa.Table, int]:
    """Return a bounded table of anchors with high document frequency and their group keys, plus total text bytes."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            runs = find_anchor_runs(*to_byte_buffers(batch["text"]), length)
            ids = batch["id"].to_numpy()[runs.row]
            yield pa.record_batch(
                {
                    "anchor": runs.anchor,
                    "id": ids,
                    "host": _compute_group_keys(ids, runs.ordinal),
                }
            )

    observed = texts.observe(
        metrics := Observation(),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes"),
    )
    sample = materialize(observed.where(F.xxhash64("id") % SAMPLE_ONE_IN == 0))
    by_anchor = sample.mapInArrow(
        extract_anchors, "anchor long, id long, host long"
    ).groupBy("anchor")
    doc_counts = by_anchor.agg(
        F.count_distinct("id").alias("holders"), F.min_by("host", "id").alias("host")
    )
    common = (
        doc_counts.where(F.col("holders") >= SAMPLED_HOLDERS)
        .orderBy(F.desc("holders"))
        .limit(MOST_COMMON_ANCHORS)
    )
    return common.select("anchor", "host").toArrow(), metrics.get["bytes"]


def _build_anchor_index(common: pa.Table) -> tuple[pd.Index, np.ndarray]:
    return pd.Index(common["anchor"].to_numpy()), np.append(
        common["host"].to_numpy(), NO_GROUP
    )


def _find_shared_runs(bucket: pa.Table) -> pa.Table:
    """Return runs whose anchor occurs in multiple documents.

    `hint` packs the run's ordinal into the upper 32 bits and its group key into the lower 32 bits.
    """
    entries = unpack_all(bucket, OCCURRENCE_DTYPE)
    entries = entries[pd.Index(entries["mark"]).duplicated(keep=False)]
    entries = entries[np.lexsort((entries["ordinal"], entries["id"], entries["mark"]))]
    bounds = np.append(np.flatnonzero(changes(entries["mark"])), len(entries))
    first, last = (
        np.repeat(entries[indices], np.diff(bounds))
        for indices in (bounds[:-1], bounds[1:] - 1)
    )
    hints = entries["ordinal"].astype(np.int64) << 32 | _compute_group_keys(
        first["id"], first["ordinal"]
    )
    is_shared = first["id"] != last["id"]
    return pa.table({"id": entries["id"][is_shared], "hint": hints[is_shared]})


def _extract_passages(
    batch: pa.RecordBatch, length: int, common: pd.Index, common_group_keys: np.ndarray
) -> pa.RecordBatch:
    data, offsets = to_byte_buffers(batch["text"])
    runs = find_anchor_runs(data, offsets, length)
    hints = batch["hints"].flatten().to_numpy()
    hint_rows = np.repeat(
        np.arange(len(batch)), batch["hints"].value_lengths().fill_null(0).to_numpy()
    )
    group_keys = common_group_keys[common.get_indexer(runs.anchor)]
    group_keys[np.searchsorted(runs.row, hint_rows) + (hints >> 32)] = (
        hints & 0xFFFFFFFF
    )
    bounds = np.append(
        np.flatnonzero(changes(group_keys) | changes(runs.row)), len(group_keys)
    )
    first_runs, last_runs = (
        indices[group_keys[bounds[:-1]] != NO_GROUP]
        for indices in (bounds[:-1], bounds[1:] - 1)
    )
    chunk_counts = -((runs.first[first_runs] - runs.end[last_runs]) // PASSAGE_WINDOWS)
    first_runs = np.repeat(first_runs, chunk_counts)
    last_runs = np.repeat(last_runs, chunk_counts)
    starts = runs.first[first_runs] + PASSAGE_WINDOWS * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    rows = runs.row[first_runs]
    sizes = np.minimum(runs.end[last_runs] - starts, PASSAGE_WINDOWS) + length - 1
    passages = to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )
    columns = [
        group_keys[first_runs],
        batch["id"].take(rows),
        starts - offsets[rows],
        passages,
    ]
    return pa.record_batch(columns, ["host", "id", "start", "passage"])


def find_candidate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return `host`, `id`, `start` and `passage` bytes for each passage that may contain a duplicate substring.

    Each window belongs to at most one passage. `texts` must have a unique integer `id` and a `text`, both non-null.
    """
    common_anchors, total_bytes = _find_common_anchors(texts, length)
    get_anchor_index = cache_per_worker(
        texts.sparkSession, _build_anchor_index, common_anchors
    )
    num_buckets = choose_bucket_count(4 * total_bytes / length)

    def pack_rare_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            runs = find_anchor_runs(*to_byte_buffers(batch["text"]), length)
            entries = build_entries(
                OCCURRENCE_DTYPE,
                mark=runs.anchor,
                ordinal=runs.ordinal,
                id=batch["id"].to_numpy()[runs.row],
            )
            is_rare = get_anchor_index()[0].get_indexer(runs.anchor) < 0
            yield pack_by_bucket(
                entries[is_rare], (runs.anchor[is_rare] >> 32) % num_buckets
            )

    def extract_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extract_passages(batch, length, *get_anchor_index())
            for batch in split_batches(batches)
        )

    shared_runs = (
        texts.mapInArrow(pack_rare_anchors, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_shared_runs, "id long, hint long")
    )
    hints = materialize(
        shared_runs.repartition("id")
        .groupBy("id")
        .agg(F.collect_list("hint").alias("hints"))
    )
    return texts.join(hints, "id", "left").mapInArrow(
        extract_passage_batches, "host long, id long, start long, passage binary"
    )
