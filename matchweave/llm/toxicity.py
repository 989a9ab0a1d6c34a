"""Compression-based toxicity scoring: measures how much better text compresses with a toxic dictionary added.

One zstandard dictionary is trained on ordinary documents and several on toxic ones, all using contiguous text.
Each eight-word window is compressed with the ordinary dictionary, then again with a toxic dictionary appended.
A window is flagged when the bytes saved reach a calibrated threshold. A document is scored by the span with the
highest total savings from flagged windows, regardless of its position in the text.

Abuse is usually a few words in otherwise ordinary text, so the signal is small and two measures reduce noise.
First, words are encoded as fixed-width codes, so only whole words and word sequences can match. Second, the
minimum saving across the toxic dictionaries is used: recurring toxic phrases appear in all of them, while the
incidental context that the trainer extracts with those phrases varies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    splitmix64,
)
from matchweave.llm.dictionaries import (
    compressed_lengths,
    create_compressor,
    train_dictionaries,
)
from matchweave.llm.frames import temp_column_name
from matchweave.llm.texts import (
    split_batches,
    limit_arrow_batch_size,
    split_unicode_words,
    release_memory,
    slice_by_bytes,
    sanitize_text,
)
from matchweave.llm.training import (
    fit_lasso_logistic,
    sample_labelled_docs,
    sigmoid_column,
)
from matchweave.workspace import run_concurrently, materialize, scratch_scope

WINDOW_WORDS = 8
STEP_WORDS = 4
WINDOWS_PER_SPAN = 64
CODE_BYTES = 20
CONTEXT_WORDS = 2
# In scripts written without spaces, each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"

# Training text is split into passages by content-defined chunking, so duplicated text is counted only once.
TYPICAL_PASSAGE_WORDS = 32
MAX_PASSAGE_WORDS = 48
# Training settings by label. The ordinary dictionary is larger so that it covers content common to both classes.
DICTIONARIES = {
    0: {"count": 1, "largest": 2**20, "shrink": 4, "segment": 2},
    1: {"count": 4, "largest": 160 * 2**10, "shrink": 16, "segment": 3},
}

# One in this many labelled documents is held out of dictionary training to select a savings threshold (in bytes).
CALIBRATION_MODULUS = 5
SAVINGS_THRESHOLDS = tuple(range(4, 25))
PENALTY = 0.0005


class EncodedTexts(NamedTuple):
    """Texts encoded for compression: text `i` is `codes[offsets[i] : offsets[i + 1]]`."""

    codes: np.ndarray
    offsets: np.ndarray


def spell(texts: pa.Array) -> EncodedTexts:
    """Encode each lowercased word as a 16-byte hash with a 4-byte prefix that depends on the two preceding words.

    The compressor stores only one match position per short byte sequence. The prefix points it to the same trigram
    in the dictionary, so it finds known phrases even when their individual words are common.
    """
    words = split_unicode_words(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words.distinct.to_pylist())), "<u4"
    ).reshape(-1, 4)
    word_hashes = hashes[words.index]
    context = np.zeros(len(words.index) + 1, "<u4")
    for i in range(CONTEXT_WORDS):
        context[1:] = context[:-1] ^ word_hashes[:, i]
        context[words.offsets] = 0
    return EncodedTexts(
        np.column_stack([context[:-1] ^ word_hashes[:, -1], word_hashes]), words.offsets
    )


def _sliding_windows(
    offsets: np.ndarray, length: int, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row, start and end. Partial windows at row boundaries keep coverage uniform."""
    sizes, overlap = np.diff(offsets), length - step
    counts = np.where(sizes > 0, -(-(sizes + overlap) // step), 0)
    rows = owners(lengths_to_offsets(counts))
    starts = (
        offsets[rows] - overlap + step * concat_ranges(np.zeros_like(counts), counts)
    )
    return (
        rows,
        np.maximum(starts, offsets[rows]),
        np.minimum(starts + length, offsets[rows + 1]),
    )


def _extract_passages(sample: DataFrame) -> DataFrame:
    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            codes, offsets = spell(batch["text"])
            boundaries = np.union1d(
                offsets, np.flatnonzero(codes[:, 0] % TYPICAL_PASSAGE_WORDS == 0)
            )
            _, starts, _ = _sliding_windows(
                boundaries, MAX_PASSAGE_WORDS, MAX_PASSAGE_WORDS
            )
            yield pa.record_batch(
                {
                    "passage": to_binary_array(
                        codes, np.r_[starts, len(codes)] * codes.shape[1]
                    )
                }
            )

    return sample.select("text").mapInArrow(split_passages, "passage binary")


class _Compressors:
    """Task-scoped compressors. Their tables are too large to cache per worker."""

    def __init__(self, ordinary_dict: bytes, toxic_dicts: Sequence[bytes]):
        self.ordinary = create_compressor(ordinary_dict)
        self.toxic = [
            create_compressor(ordinary_dict + toxic_dict) for toxic_dict in toxic_dicts
        ]

    def savings(self, data: bytes, spans: np.ndarray, threshold: int) -> np.ndarray:
        """Return each span's minimum bytes saved across toxic dictionaries, stopping early once below `threshold`."""
        baseline_lengths = compressed_lengths(self.ordinary, data, spans)
        savings = baseline_lengths.copy()
        for compressor in self.toxic:
            candidates = np.flatnonzero(savings >= threshold)
            bytes_saved = baseline_lengths[candidates] - compressed_lengths(
                compressor, data, spans[candidates]
            )
            savings[candidates] = np.minimum(savings[candidates], bytes_saved)
        return savings

    def measure(self, texts: pa.Array, thresholds: Sequence[int]) -> np.ndarray:
        codes, offsets = spell(texts)
        rows, starts, ends = _sliding_windows(offsets, WINDOW_WORDS, STEP_WORDS)
        windows = np.column_stack([starts, ends - starts]) * CODE_BYTES
        savings = self.savings(codes.tobytes(), windows, min(thresholds))
        peaks = np.zeros((len(thresholds), len(texts)), np.int64)
        for peak, threshold in zip(peaks, thresholds):
            flagged = np.flatnonzero(savings >= threshold)
            span_ends = np.minimum(
                flagged + WINDOWS_PER_SPAN,
                np.searchsorted(rows, rows[flagged], side="right"),
            )
            prefix_sums = lengths_to_offsets(savings[flagged])
            np.maximum.at(
                peak,
                rows[flagged],
                prefix_sums[np.searchsorted(flagged, span_ends)] - prefix_sums[:-1],
            )
        return np.column_stack([np.log1p(np.diff(offsets)), *peaks / CODE_BYTES])


def _toxicity_features(
    spark: SparkSession,
    text: Column,
    ordinary_dict: bytes,
    toxic_dicts: Sequence[bytes],
    thresholds: Sequence[int],
) -> Column:
    """Build a feature array: the log word count, then the peak span savings (in words) for each threshold."""
    dictionaries = spark.sparkContext.broadcast((ordinary_dict, toxic_dicts))

    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        compressors = _Compressors(*dictionaries.value)
        for texts in batches:
            features = np.vstack(
                [
                    compressors.measure(texts[rows], thresholds)
                    for rows in slice_by_bytes(texts)
                ]
            )
            yield to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            )
        del compressors
        release_memory()

    return F.arrow_udf(compute_features, "array<double>")(text)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary_dictionary: bytes
    toxic_dictionaries: Sequence[bytes]
    least_saving: int
    intercept: float
    length_weight: float
    peak_weight: float


def _calibrate(
    sample: DataFrame, ordinary_dict: bytes, toxic_dicts: Sequence[bytes]
) -> ToxicityModel:
    """Select the savings threshold and fitted weights with the lowest log loss on the sample."""
    features_column = _toxicity_features(
        sample.sparkSession,
        F.col("text"),
        ordinary_dict,
        toxic_dicts,
        SAVINGS_THRESHOLDS,
    )
    examples = (
        sample.select("id", "label", features_column.alias("measures"))
        .toArrow()
        .sort_by("id")
    )
    # Add an empty text as a negative example, so a model trained without labels rejects nothing.
    is_toxic = np.r_[0, examples["label"].to_numpy()]
    flat_features = np.r_[
        np.zeros(1 + len(SAVINGS_THRESHOLDS)),
        pc.list_flatten(examples["measures"]).to_numpy(),
    ]
    log_lengths, *peaks = flat_features.reshape(len(is_toxic), -1).T
    fits = []
    for threshold, peak in zip(SAVINGS_THRESHOLDS, peaks):
        features = np.column_stack([log_lengths, peak])
        intercept, weights = fit_lasso_logistic(features, is_toxic, PENALTY)
        log_odds = intercept + features @ weights
        fits.append(
            (
                np.mean(np.logaddexp(0, log_odds) - is_toxic * log_odds),
                threshold,
                intercept,
                *weights.tolist(),
            )
        )
    return ToxicityModel(ordinary_dict, toxic_dicts, *min(fits)[1:])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train the dictionaries and calibrate the thresholds on the full text of at most `sample_rows` documents.

    `labels` must contain the id column and `label` (1 for toxic). The dictionaries are trained on 80% of the
    sample, and the rest is held out for calibration. The texts stay on the executors. Without toxic examples,
    every text gets the same score, at most 0.25.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = materialize(
            sample_labelled_docs(
                limit_arrow_batch_size(docs),
                labels,
                sample_rows,
                id_column,
                text_column,
            )
        )
        is_holdout = F.pmod(F.hash("id"), F.lit(CALIBRATION_MODULUS)) == 0

        def train_for_label(label: int) -> list[bytes]:
            texts = sample.where(~is_holdout & (F.col("label") == label))
            return train_dictionaries(
                _extract_passages(texts), CODE_BYTES, **DICTIONARIES[label]
            )

        (ordinary_dict,), toxic_dicts = run_concurrently(
            spark, train_for_label, DICTIONARIES
        )
        return _calibrate(sample.where(is_holdout), ordinary_dict, toxic_dicts)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add each document's toxicity probability as column `output`, replacing any existing column of that name.

    Rows are scored independently without a shuffle, so duplicates get the same score, other columns have no effect,
    and empty input gives empty output. Null text is treated as empty and produces no windows. Words are never
    truncated, regardless of length.
    """
    temp_column = temp_column_name()
    dictionaries = (model.ordinary_dictionary, model.toxic_dictionaries)
    features = _toxicity_features(
        docs.sparkSession,
        sanitize_text(text_column),
        *dictionaries,
        [model.least_saving],
    )
    # The explode blocks predicate pushdown, so a later filter on the score does not compress every text again.
    features_df = limit_arrow_batch_size(docs).withColumn(
        temp_column, F.explode(F.array(features))
    )
    log_odds = (
        model.intercept
        + model.length_weight * F.col(temp_column)[0]
        + model.peak_weight * F.col(temp_column)[1]
    )
    return features_df.withColumn(output, sigmoid_column(log_odds)).drop(temp_column)
