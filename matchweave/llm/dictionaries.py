"""Train zstandard dictionaries on arbitrarily large corpora and compute compressed sizes of short inputs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.llm.texts import release_memory
from matchweave.workspace import materialize_with_metrics

# Training input size per task, and the size of the samples it is split into.
SHARD_BYTES = 6 * 2**20
SAMPLE_BYTES = 512
TRAINER_PARAMS = {"d": 8, "f": 22, "split_point": 1.0, "level": 1}
# Minimum input and dictionary sizes that the trainer accepts.
MIN_TEXT_BYTES = 8 * SAMPLE_BYTES
MIN_DICTIONARY_BYTES = 1024
# Upper bound on the size of the dictionary header (id and entropy tables).
HEADER_BYTES = 256
# Size the match tables to index every position in 1 MB, so that few dictionary matches are missed.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 6,
    "hash_log": 21,
    "chain_log": 20,
    "window_log": 22,
}


def _eight_byte_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))


def _recover_whole_records(dictionary: bytes, text: bytes, width: int) -> bytes:
    """Return the complete records found in the dictionary, in order. The trainer ignores record boundaries."""
    records = np.frombuffer(text, np.uint8).reshape(-1, width)
    windows = _eight_byte_windows(dictionary)
    record_at_offset = np.full(len(windows) + width, -1)
    # Match records by suffix, then by prefix, so that prefix matches take precedence.
    for shift in (width - 8, 0):
        keys, record_indices = np.unique(
            _eight_byte_windows(text)[shift::width], return_index=True
        )
        key_indices = np.searchsorted(keys, windows).clip(max=len(keys) - 1)
        match_offsets = np.flatnonzero(keys[key_indices] == windows)
        record_at_offset[match_offsets + width - shift] = record_indices[
            key_indices[match_offsets]
        ]
    return records[record_at_offset[record_at_offset >= 0]].tobytes()


def _build_training_samples(text: bytes, dict_size: int) -> list[bytes]:
    """Split text into samples. Prepend noise, as the trainer drops its first (best) segments to fit the header."""
    padded = (
        np.random.default_rng(0).bytes(2 * HEADER_BYTES * (10 + len(text) // dict_size))
        + text
    )
    return [
        padded[start : start + SAMPLE_BYTES]
        for start in range(0, len(padded), SAMPLE_BYTES)
    ]


def _train_dictionary(text: bytes, width: int, dict_size: int, segment: int) -> bytes:
    if len(text) < MIN_TEXT_BYTES:
        return text
    dictionary = zstandard.train_dictionary(
        dict_size,
        _build_training_samples(text, dict_size),
        k=segment * width,
        **TRAINER_PARAMS,
    ).as_bytes()
    header = dictionary[:HEADER_BYTES].ljust(
        width * math.ceil(HEADER_BYTES / width), b"\0"
    )
    return header + _recover_whole_records(dictionary, text, width)


def train_dictionaries(
    passages_df: DataFrame,
    width: int,
    count: int,
    largest: int,
    shrink: int,
    segment: int,
    shard_bytes: int = SHARD_BYTES,
) -> list[bytes]:
    """Train `count` dictionaries on the distinct values of `passage`, each a sequence of `width`-byte records.

    A dictionary consists of the most frequent sequences of `segment` records. It is about `shrink` times smaller
    than the input, capped at about `largest` bytes. When `count` > 1, each dictionary holds out a different fold of
    the passages, so only common content appears in all of them. Input larger than `shard_bytes` is hash-partitioned
    into shards whose dictionaries become the input of the next level, so every passage contributes and no task
    holds much more than one shard.
    """
    if shard_bytes < 4 * max(largest, MIN_TEXT_BYTES):
        raise ValueError("a shard must have room for four dictionaries")
    df, metrics = materialize_with_metrics(
        passages_df.distinct(), total="coalesce(sum(length(passage)), 0)"
    )
    dict_size = min(largest, max(metrics["total"] // shrink, MIN_DICTIONARY_BYTES))
    remaining_bytes = metrics["total"]

    def make_shard_trainer(is_final_level: bool) -> Callable[[pa.Table], pa.Table]:
        def train_shard(shard: pa.Table) -> pa.Table:
            text = b"".join(shard.sort_by("order")["passage"].to_pylist())
            release_memory()
            dictionary = _train_dictionary(text, width, dict_size, segment)
            step = segment * width
            release_memory()
            # The trainer selects segments evenly across its input, so emit chunks that the next level can shuffle.
            chunks = (
                [dictionary]
                if is_final_level
                else [dictionary[i : i + step] for i in range(0, len(dictionary), step)]
            )
            return pa.table(
                {
                    "member": pa.repeat(shard["member"][0], len(chunks)),
                    "passage": chunks,
                }
            )

        return train_shard

    df = df.withColumn("member", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    if count > 1:
        df = df.where(F.col("member") != F.pmod(F.hash("passage"), F.lit(count)))
    while remaining_bytes:
        num_shards = math.ceil(remaining_bytes / shard_bytes)
        hashed_df = df.withColumn("order", F.xxhash64("member", "passage"))
        by_shard = hashed_df.withColumn(
            "shard", F.pmod("order", F.lit(num_shards))
        ).groupBy("member", "shard")
        df = by_shard.applyInArrow(
            make_shard_trainer(num_shards == 1), "member int, passage binary"
        )
        remaining_bytes = num_shards * dict_size if num_shards > 1 else 0
    dictionaries = {row["member"]: bytes(row["passage"]) for row in df.collect()}
    return [dictionaries.get(member, b"") for member in range(count)]


def create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(3, **COMPRESSION_PARAMS)
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    )


def compressed_lengths(
    compressor: zstandard.ZstdCompressor, data: bytes, spans: np.ndarray
) -> np.ndarray:
    """Compress each (start, length) span of `data` independently and return the compressed sizes in bytes."""
    if not len(spans):
        return np.zeros(0, np.int64)
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(data, spans.astype(np.uint64).tobytes())
    )
    return np.fromiter(map(len, frames), np.int64, len(spans))
