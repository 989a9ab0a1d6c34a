"""On-disk storage for token ids, entropy-coded in independent blocks that can be decoded in parallel.

A token dataset is a directory of three Parquet tables. Parquet is only the container: it gives Spark splittable
files, block pruning by id, and exactly-once task commits on any file system.

- `frequencies`: the global token frequency table used to encode every block.
- `blocks`: whole documents in ascending id order, with their ids and lengths, plus the `checkpoints` and `stream`
  described in `rans`. `part` is the partition id, and `offset` is the block's token offset within its partition.
- `parts`: the global token offset of each partition. It is written last, so it also serves as a completion marker.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
)
from matchweave.llm.frames import prepare_join_side, cache_per_worker
from matchweave.llm.rans import RansCodec, CorruptBlockError, scale_counts
from matchweave.workspace import new_scratch_path, scratch_scope

COUNT_BATCH_SIZE = 2**20
BLOCK_COLUMNS = """part int, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>,
    lengths array<long>, index_crc32 long, checkpoints binary, stream binary"""


def _count_tokens(tokens: DataFrame, token_dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id, pre-aggregating per batch and collecting only one row per id."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = to_byte_buffers(batch["ids"])[0].view(token_dtype)
            counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
            for start in range(0, len(ids), COUNT_BATCH_SIZE):
                counts += np.bincount(
                    ids[start : start + COUNT_BATCH_SIZE], minlength=len(counts)
                )
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_batches, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = sums
    return counts


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group whole documents into blocks of at least `block_bytes`. The last block may be smaller."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        start = 0
        offsets = lengths_to_offsets(pc.binary_length(batch["ids"]).to_numpy())
        while (end := np.searchsorted(offsets, offsets[start] + block_bytes)) <= len(
            batch
        ):
            yield batch[start:end]
            start = end
        remainder = [batch[start:]]
    yield from filter(len, remainder)


def _index_checksum(doc_ids: pa.Array, lengths: np.ndarray) -> int:
    return zlib.crc32(
        np.concatenate([doc_ids.fill_null(0).to_numpy(), lengths]).astype("<i8")
    )


def _encode_blocks(
    sorted_df: DataFrame,
    token_dtype: np.dtype,
    frequencies: np.ndarray,
    block_tokens: int,
) -> DataFrame:
    get_codec = cache_per_worker(sorted_df.sparkSession, RansCodec, frequencies)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in _iter_blocks(batches, block_tokens * token_dtype.itemsize):
            data, byte_offsets = to_byte_buffers(block["ids"])
            ids = data.view(token_dtype)
            doc_ids = block["doc_id"]
            lengths = np.diff(byte_offsets) // token_dtype.itemsize
            checkpoints, stream = get_codec().encode(ids)
            columns = {
                "part": block["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "first_id": doc_ids[:1],
                "last_id": doc_ids[-1:],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], doc_ids),
                "lengths": to_list_array(lengths, np.array([0, len(block)])),
                "index_crc32": [_index_checksum(doc_ids, lengths)],
                "checkpoints": [checkpoints],
                "stream": [stream],
            }
            yield pa.record_batch(columns)
            offset += len(ids)

    return sorted_df.mapInArrow(encode_batches, BLOCK_COLUMNS)


def write_token_files(
    tokens: DataFrame,
    token_dtype: np.dtype,
    path: str,
    block_tokens: int = 2**20,
    file_tokens: int = 2**23,
) -> None:
    """Write the output of `tokenize` (`doc_id` and packed `ids`) to the new directory `path`, sorted by `doc_id`.

    `block_tokens` and `file_tokens` are approximate target sizes; a long document produces an oversized block.
    No rows are dropped: null ids sort first, and rows with duplicate ids are ordered deterministically.
    Empty input produces a valid, empty dataset.
    """
    spark = tokens.sparkSession
    with scratch_scope(spark):
        # Counting, range sampling and encoding each scan the ids, and staging is far cheaper than re-tokenizing.
        tokens.select("doc_id", "ids").write.parquet(
            staging_path := new_scratch_path(spark, "tokens"), compression="zstd"
        )
        staged_df = spark.read.schema("doc_id long, ids binary").parquet(staging_path)
        counts = _count_tokens(staged_df, token_dtype)
        frequencies = scale_counts(counts)
        spark.createDataFrame(pa.table({"frequencies": [frequencies]})).write.parquet(
            f"{path}/frequencies"
        )
        # Use the input partition id as the last range key to reduce skew from large groups of identical rows.
        sort_keys = ("doc_id", F.crc32("ids"))
        num_files = max(1, math.ceil(counts.sum() / file_tokens))
        partitioned_df = staged_df.repartitionByRange(
            num_files, *sort_keys, F.spark_partition_id()
        )
        sorted_df = partitioned_df.withColumn(
            "part", F.spark_partition_id()
        ).sortWithinPartitions(*sort_keys)
        writer = _encode_blocks(sorted_df, token_dtype, frequencies, block_tokens).write
        writer.option("parquet.enable.dictionary", "false").parquet(
            f"{path}/blocks", compression="none"
        )
    sizes = (
        spark.read.schema(BLOCK_COLUMNS)
        .parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    partition_offset = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sizes.select("part", partition_offset.alias("first_token")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian 32-bit).

    `between` restricts the read to an inclusive `doc_id` range, and only the matching spans are decoded.
    A block checksum mismatch fails the job.
    """
    (frequencies,) = spark.read.parquet(f"{path}/frequencies").first()
    get_codec = cache_per_worker(spark, RansCodec, np.array(frequencies))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            doc_ids = block["doc_ids"].values
            lengths = block["lengths"].values.to_numpy()
            if _index_checksum(doc_ids, lengths) != block["index_crc32"].as_py():
                raise CorruptBlockError(
                    "the checksum of a block's documents does not match"
                )
            offsets = lengths_to_offsets(lengths)
            low = 0
            high = len(doc_ids)
            if between:
                non_null_ids = doc_ids.drop_null().to_numpy()
                low, high = doc_ids.null_count + np.array(
                    [
                        (non_null_ids < between[0]).sum(),
                        (non_null_ids <= between[1]).sum(),
                    ]
                )
            if low < high:
                encoded = block["checkpoints"].as_py(), block["stream"].as_py()
                ids = get_codec().decode(*encoded, *offsets[[-1, low, high]].tolist())
                columns = {
                    "doc_id": doc_ids[low:high],
                    "start": block["first_token"].as_py()
                    + block["offset"].as_py()
                    + offsets[low:high],
                    "n_tokens": lengths[low:high],
                    "ids": to_binary_array(ids, offsets[low : high + 1] - offsets[low]),
                }
                yield pa.record_batch(columns)

    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks")
    if between:
        within_upper_bound = F.col("first_id").isNull() | (
            F.col("first_id") <= between[1]
        )
        blocks = blocks.where(within_upper_bound & (F.col("last_id") >= between[0]))
    blocks_with_offsets = blocks.join(
        prepare_join_side(spark.read.parquet(f"{path}/parts")), "part"
    )
    return blocks_with_offsets.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )
