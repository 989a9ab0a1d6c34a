"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

Sharding by document would require merging every shard with every other. Instead, text is partitioned by content
(see `anchors`) so that identical substrings are co-located. They are adjacent in a shard's suffix array, and the
longest common prefix (LCP) array marks where each run ends. Only a `host` key that is too large for one shard is
split across several, and only those shards need to merge their sorted substrings.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.llm.anchors import find_candidate_passages
from matchweave.llm.arrays import to_byte_buffers, changes, concat_ranges, splitmix64
from matchweave.llm.frames import (
    shuffle_cleanup,
    keep_longest_text_per_id,
    temp_column_name,
)
from matchweave.llm.parcels import PACKED_SCHEMA, pack_by_bucket, build_entries, unpack
from matchweave.llm.suffix_arrays import (
    lcp_array,
    merge_sorted_runs,
    suffix_array,
    append_sentinels,
)
from matchweave.llm.texts import limit_arrow_batch_size, sanitize_text
from matchweave.operators.lookup import lookup
from matchweave.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

SHARD_BYTES = 2**19
SHARDS_PER_TASK = 16
SPANS_SCHEMA = "id long, start long, end long"
REMOVAL_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


def _substring_dtype(length: int) -> np.dtype:
    """Return the dtype for a substring and a span it covers in the shard's earliest document containing it."""
    return np.dtype(
        [("string", f"S{length}"), ("id", "i8"), ("start", "i8"), ("end", "i8")]
    )


def _merge_windows(
    starts: np.ndarray, is_group_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per group, returning each span's first window index and end offset."""
    deltas = np.diff(starts, prepend=0)
    bounds = np.append(
        np.flatnonzero(is_group_start | (deltas < 0) | (deltas > length)), len(starts)
    )
    return bounds[:-1], starts[bounds[1:] - 1] + length


def _search_shard(passages: pa.Table, length: int, num_buckets: int) -> pa.Table:
    """Find duplicate spans in a shard. If its `host` key is split, also pack the remaining substrings for merging."""
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    (data, offsets), passage_indices = (
        to_byte_buffers(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    order = suffix_array(symbols := append_sentinels(data, offsets))
    rank_by_position = np.empty_like(order)
    rank_by_position[order] = np.cumsum(lcp_array(symbols, order) < length) - 1

    counts = np.diff(offsets)[passage_indices] - length + 1
    positions = concat_ranges(offsets[passage_indices] + passage_indices, counts)
    starts = concat_ranges(passages["start"].to_numpy(), counts)
    ranks = rank_by_position[positions]
    doc_ids = np.repeat(passages["id"].to_numpy(), counts)
    min_doc_ids = np.full(len(order), doc_ids.max())
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    duplicates = np.flatnonzero(min_doc_ids[ranks] < doc_ids)
    originals = np.flatnonzero(min_doc_ids[ranks] == doc_ids)
    first_windows, ends = _merge_windows(
        starts[duplicates], changes(doc_ids[duplicates]), length
    )
    spans = pa.table(
        {
            "id": doc_ids[duplicates[first_windows]],
            "start": starts[duplicates[first_windows]],
            "end": ends,
        }
    )

    originals = originals if passages["split_host"][0].is_valid else originals[:0]
    originals = originals[np.lexsort((starts[originals], ranks[originals]))]
    first_windows, ends = _merge_windows(
        starts[originals], changes(ranks[originals]), length
    )
    originals = originals[first_windows]
    substring_bytes = sliding_window_view(symbols.astype(np.uint8), length)[
        positions[originals]
    ]
    fields = {
        "string": substring_bytes.view(f"S{length}").ravel(),
        "id": doc_ids[originals],
        "start": starts[originals],
    }
    hashes = splitmix64(
        np.einsum("ij,j->i", substring_bytes, splitmix64(np.arange(length)))
    )
    packed = pack_by_bucket(
        build_entries(_substring_dtype(length), **fields, end=ends),
        hashes % num_buckets,
    )
    return pa.concat_tables([spans, pa.table(packed)], promote_options="default")


def _merge_shards(bucket: pa.Table, length: int) -> pa.Table:
    """Return the spans of substrings that also occur in an earlier document in another shard."""
    substrings = merge_sorted_runs(
        [
            unpack(payload, _substring_dtype(length))
            for payload in bucket["parcel"].to_pylist()
        ],
        "string",
    )
    is_group_start = changes(substrings["string"])
    is_duplicate = (
        np.minimum.reduceat(substrings["id"], np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        < substrings["id"]
    )
    return pa.table(
        {name: substrings[name][is_duplicate] for name in ("id", "start", "end")}
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the `spans` covering exactly the bytes to remove for each affected `id`. Spans may overlap."""
    spark = texts.sparkSession
    passages_df = materialize_with_cleanup(
        spark, lambda: find_candidate_passages(texts, length)
    )
    host_sizes_df, metrics = materialize_with_metrics(
        passages_df.groupBy("host").agg(
            (F.sum(F.octet_length("passage")) / shard_bytes).alias("fills")
        ),
        shards="zeroifnull(sum(fills))",
        split="zeroifnull(sum(if(fills > 1, fills, 0)))",
    )
    num_shards, num_buckets = (
        math.floor(metrics[name]) + 1 for name in ("shards", "split")
    )
    sharded_df = lookup(
        passages_df, materialize(host_sizes_df.where("fills > 1")), ["host"]
    ).selectExpr(
        "if(fills > 1, host, null) as split_host",
        f"if(fills > 1, pmod(xxhash64(id, start), ceil(fills)), pmod(host, {num_shards})) as shard",
        "* except (host, fills)",
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_shards // SHARDS_PER_TASK
    )
    shard_keys = ["split_host", "shard"]
    by_shard = sharded_df.repartition(num_partitions, *shard_keys).groupBy(*shard_keys)
    shard_results_df = by_shard.applyInArrow(
        lambda shard: _search_shard(shard, length, num_buckets),
        f"{SPANS_SCHEMA}, {PACKED_SCHEMA}",
    )
    shard_results_df = materialize(shard_results_df)
    by_bucket = (
        shard_results_df.where("id is null")
        .select("bucket", "parcel")
        .groupBy("bucket")
    )
    cross_shard_df = by_bucket.applyInArrow(
        lambda bucket: _merge_shards(bucket, length), SPANS_SCHEMA
    )
    spans = cross_shard_df.union(
        shard_results_df.where("id is not null").select(cross_shard_df.columns)
    )
    return (
        spans.repartition("id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    merged_spans, retained_chunks, cursor = [], [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if not merged_spans or span["start"] > cursor:
            retained_chunks.append(text[cursor : span["start"]])
            merged_spans.append(span)
        merged_spans[-1]["end"] = cursor = max(cursor, span["end"])
    return {
        "kept": b"".join([*retained_chunks, text[cursor:]]),
        "removed": merged_spans,
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = (
        doc_spans and _remove_spans(text, doc_spans)
        for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
    )
    return pa.array(results, pa.struct({"kept": pa.binary(), "removed": spans.type}))


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    Adds or replaces the columns `removed` (maximal spans, as `start` and `end` UTF-8 byte offsets) and `kept` (the
    remaining bytes). `kept` is binary because a removal can split a character. Matching uses the original input, and
    substrings repeated only within one document are retained. The result does not depend on `shard_bytes`.

    Ids must be integers. Null text is treated as empty. Rows are deduplicated by id, keeping the longest text.
    Rows with a null id keep their full text and are excluded from matching. Empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    doc_id = F.col(id_column).cast("long")
    text = sanitize_text(text_column)
    docs = keep_longest_text_per_id(
        limit_arrow_batch_size(docs), id_column, text_column
    )
    texts = docs.select(doc_id.alias("id"), text.alias("text")).dropna()
    with shuffle_cleanup(docs.sparkSession):
        spans_df = materialize_with_cleanup(
            docs.sparkSession, lambda: _find_repeated_spans(texts, length, shard_bytes)
        )
    join_key = temp_column_name()
    spans_column = temp_column_name()
    result_column = temp_column_name()
    joined_df = docs.join(
        spans_df.toDF(join_key, spans_column), doc_id == F.col(join_key), "left"
    )
    joined_df = joined_df.withColumn(
        result_column,
        F.arrow_udf(_remove_spans_batch, REMOVAL_SCHEMA)(
            F.when(F.isnotnull(spans_column), text.cast("binary")), spans_column
        ),
    )
    retained_bytes = F.coalesce(f"{result_column}.kept", text.cast("binary"))
    removed_spans = F.coalesce(f"{result_column}.removed", F.array())
    return joined_df.withColumns(
        {"kept": retained_bytes, "removed": removed_spans}
    ).drop(join_key, spans_column, result_column)
