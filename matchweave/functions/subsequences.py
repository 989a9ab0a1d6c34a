"""Longest common subsequence (LCS) string similarity, which Spark has no built-in function for.

Spark's Levenshtein distance is unsuitable because it allows substitutions. LCS lengths are computed with a
bit-parallel algorithm, using one bit per character of the first string (Crochemore, Iliopoulos, Pinzon and Reid, 2001).
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
# Number of pairs processed at once, sized to fit in the CPU cache.
_PAIR_BATCH_SIZE = 2**15


def _to_code_points(texts: pa.Array, width: int) -> np.ndarray:
    return (
        texts.to_numpy(zero_copy_only=False)
        .astype(f"U{width}")
        .view(np.uint32)
        .reshape(len(texts), width)
    )


def _bit_parallel_lcs_lengths(firsts: pa.Array, seconds: pa.Array) -> np.ndarray:
    """Compute LCS lengths, vectorized over a batch of pairs whose strings have at most `WORD_BITS` characters."""
    first_lengths, second_lengths = (
        pc.utf8_length(texts).to_numpy() for texts in (firsts, seconds)
    )
    first_codes, second_codes = (
        _to_code_points(texts, WORD_BITS) for texts in (firsts, seconds)
    )

    def to_bitmask(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, bitorder="little").view("<u8")

    unmatched = full_mask = to_bitmask(np.arange(WORD_BITS) < first_lengths[:, None])
    for pos in range(second_lengths.max(initial=0)):
        matches = unmatched & to_bitmask(first_codes == second_codes[:, pos, None]) * (
            pos < second_lengths
        )
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return first_lengths - np.bitwise_count(unmatched)


def _lengths_of_long(first: str, seconds: Sequence[str]) -> np.ndarray:
    """Compute LCS lengths between `first` and strings of any length, packed into one arbitrary-precision integer."""
    padded_lengths = np.fromiter(map(len, seconds), np.int64) + 1
    codes = np.frombuffer(" ".join([*seconds, ""]).encode("utf-32-le"), np.int32).copy()
    # The separator after each string never matches, and absorbs the carry that would overflow into the next string.
    codes[padded_lengths.cumsum() - 1] = -1

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    char_masks = {char: to_bitmask(codes == ord(char)) for char in set(first)}
    unmatched = full_mask = to_bitmask(codes >= 0)
    for char in first:
        matches = unmatched & char_masks[char]
        unmatched = ((unmatched + matches) | (unmatched ^ matches)) & full_mask
    matched = np.frombuffer(
        (full_mask ^ unmatched).to_bytes(len(codes) // 8 + 1, "little"), np.uint8
    )
    return np.add.reduceat(
        np.unpackbits(matched, bitorder="little"),
        padded_lengths.cumsum() - padded_lengths,
        dtype=np.int64,
    )


def indel_distances(firsts: Sequence[str], seconds: Sequence[str]) -> np.ndarray:
    """Return the all-pairs insertion/deletion distance matrix. `seconds` are limited to `WORD_BITS` characters each."""
    char_ids = {
        char: char_id
        for char_id, char in enumerate(sorted(set("".join(seconds))), start=1)
    }
    char_masks = np.zeros((len(char_ids) + 1, len(seconds)), np.uint64)
    for pos in range(max(map(len, seconds), default=0)):
        ids_at_pos = [char_ids.get(text[pos : pos + 1], 0) for text in seconds]
        char_masks[ids_at_pos, np.arange(len(seconds))] |= np.uint64(1 << pos)
    char_masks[0] = 0
    lcs_lengths = np.zeros((len(firsts), len(seconds)), np.int64)
    batch_size = _PAIR_BATCH_SIZE // max(len(seconds), 1) + 1
    for start in range(0, len(firsts), batch_size):
        batch = firsts[start : start + batch_size]
        unmatched = np.full((len(batch), len(seconds)), ~np.uint64(0))
        for pos in range(max(map(len, batch))):
            matches = (
                unmatched
                & char_masks[[char_ids.get(text[pos : pos + 1], 0) for text in batch]]
            )
            unmatched = (unmatched + matches) | (unmatched - matches)
        lcs_lengths[start : start + batch_size] = np.bitwise_count(~unmatched)
    return (
        np.add.outer(
            *(np.fromiter(map(len, texts), np.int64) for texts in (firsts, seconds))
        )
        - 2 * lcs_lengths
    )


def pair_ratios(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    """Compute `subsequence_ratio` for each pair in an Arrow batch, inside a Spark task."""
    is_null = pc.or_(firsts.is_null(), seconds.is_null()).to_numpy(zero_copy_only=False)
    firsts = firsts.fill_null("")
    seconds = seconds.fill_null("")
    lengths = np.stack([pc.utf8_length(firsts), pc.utf8_length(seconds)])
    is_short = lengths.max(axis=0) <= WORD_BITS
    lcs_lengths = np.zeros(len(firsts))
    lcs_lengths[is_short] = _bit_parallel_lcs_lengths(
        firsts.filter(is_short), seconds.filter(is_short)
    )
    long_pair_indices = defaultdict(list)
    for index, first in zip(
        np.flatnonzero(~is_short).tolist(), firsts.filter(~is_short).to_pylist()
    ):
        long_pair_indices[first].append(index)
    for first, indices in long_pair_indices.items():
        lcs_lengths[indices] = _lengths_of_long(
            first, seconds.take(indices).to_pylist()
        )
    total_lengths = lengths.sum(axis=0)
    return pa.array(
        np.where(
            total_lengths > 0, 200 * lcs_lengths / np.maximum(total_lengths, 1), 100
        ),
        mask=is_null,
    )


def subsequence_ratio(first: Column | str, second: Column | str) -> Column:
    """Return the percentage of both strings' characters covered by their LCS, or 100 if both are empty."""
    return F.arrow_udf(pair_ratios, "double")(first, second)
