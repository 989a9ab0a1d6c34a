"""SentencePiece encoding with segmentation sampling (subword regularization), and decoding.

Training on varied segmentations of the same text makes a model robust to them (Kudo, 2018). Segmentations are
sampled without replacement using the Gumbel top-k trick. Each carries its inclusion probability, so weighting by
probability / inclusion probability gives unbiased estimates (Kool, van Hoof and Welling, 2019). Encoding and
decoding are narrow transformations: there is no shuffle, and a retried task produces the same samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchweave.llm.arrays import to_list_array, lengths_to_offsets
from matchweave.llm.frames import cache_per_worker
from matchweave.llm.lattice import (
    Draw,
    Lattice,
    Pieces,
    sample_long_paths,
    sample_paths,
)
from matchweave.llm.texts import split_batches, limit_arrow_batch_size, sanitize_text

# Building and searching a lattice takes over 100x the size of the input text in memory.
SLICE_BYTES = 2**18
SAMPLE_COLUMNS = "sample int, ids array<int>, log_probability double, log_inclusion double, restores_text boolean"


def _log_inclusion(log_probability: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log probability that a path's Gumbel-perturbed score exceeds the threshold.

    Far below the threshold, this reduces to `log_probability - threshold`.
    """
    margin = log_probability - threshold
    return np.where(
        margin < -36, margin, np.log(-np.expm1(-np.exp(margin.clip(-36, 36))))
    )


def _sample_rows(
    pieces: Pieces,
    keys: pa.Array,
    texts: pa.Array,
    draws: list[Draw],
    thresholds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for sample_number, draw in enumerate(draws, 1):
        columns = {
            "key": keys.take(draw.rows),
            "sample": np.full(len(draw.rows), sample_number, np.int32),
            "ids": to_list_array(draw.ids, draw.offsets),
            "log_probability": draw.log_probability,
            "log_inclusion": _log_inclusion(
                draw.log_probability, thresholds[draw.rows]
            ),
            "restores_text": pc.equal(
                pieces.spell(draw.ids, draw.offsets), texts.take(draw.rows)
            ),
        }
        yield pa.record_batch(columns)


def sample_segmentations(
    docs: DataFrame,
    model: bytes,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    copy_column: str | None = None,
) -> DataFrame:
    """Sample `samples` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to `alpha`. Each
    output row has the id, `sample` (1-based, in sampling order), the piece `ids`, `log_probability`,
    `log_inclusion` and `restores_text`, which indicates whether the text round-trips byte for byte.

    Texts are not normalized, and get the standard leading space. Sampling depends only on `seed`, the id (which may
    be null) and the text, so duplicate rows get identical samples unless `copy_column` distinguishes them. If
    given, that column comes last in the output. Other columns are dropped. Null or empty text has one segmentation
    with no ids, and empty input produces an empty result.

    Very long texts are processed in 256 KiB chunks without changing the distribution. The exception is a run in
    which a piece can span every byte boundary, such as "ababab...": it is held in memory in full and takes one step
    per byte.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    get_vocabulary = cache_per_worker(docs.sparkSession, Pieces, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = get_vocabulary()
        for batch in split_batches(batches, SLICE_BYTES):
            texts = batch["text"].cast(pa.binary())
            keys = batch["key"]
            seeds = batch["seed"].to_numpy()
            texts = pc.if_else(
                pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
            )
            # Only the last text in a slice can exceed SLICE_BYTES.
            num_short = len(texts) - (len(last_text := texts[-1].as_py()) > SLICE_BYTES)
            if num_short:
                sampled = sample_paths(
                    Lattice(pieces, texts[:num_short], alpha),
                    seeds[:num_short],
                    samples,
                )
                yield from _sample_rows(pieces, keys, texts, *sampled)
            if num_short < len(texts):
                sampled = sample_long_paths(
                    pieces, last_text, alpha, seeds[num_short:], samples, SLICE_BYTES
                )
                yield from _sample_rows(
                    pieces, keys[num_short:], texts[num_short:], *sampled
                )

    key_columns = {"id": id_column} | ({"copy": copy_column} if copy_column else {})
    key = F.struct(
        *(F.col(column).alias(field) for field, column in key_columns.items())
    )
    seeded_df = docs.select(
        key, sanitize_text(text_column), F.xxhash64(F.lit(seed), *key_columns.values())
    )
    seeded_df = seeded_df.toDF("key", "text", "seed")
    sample_schema = StructType.fromDDL(SAMPLE_COLUMNS)
    id_expr, *copy_exprs = (
        F.col("key")[field].alias(column) for field, column in key_columns.items()
    )
    encoded_df = limit_arrow_batch_size(seeded_df).mapInArrow(
        encode, StructType([seeded_df.schema["key"], *sample_schema])
    )
    return encoded_df.select(id_expr, *sample_schema.names, *copy_exprs)


def decode_pieces(
    df: DataFrame, model: bytes, ids_column: str = "ids", output_column: str = "text"
) -> DataFrame:
    """Decode each row's piece ids into `output_column`, replacing any existing column of that name.

    Null or empty arrays and control pieces decode to an empty string. Null and out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    get_vocabulary = cache_per_worker(df.sparkSession, Pieces, model)

    def decode(id_lists: pa.Array) -> pa.Array:
        pieces = get_vocabulary()
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(pieces.spellings)), ids, pieces.unknown_id
        )
        decoded = pieces.spell(
            valid_ids,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    return df.withColumn(
        output_column,
        F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids_column).cast("string")),
    )
