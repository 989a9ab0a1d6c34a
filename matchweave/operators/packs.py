"""The window join of `similarity` for short texts, with the windows computed after the shuffle instead of before.

Each side of a block is partitioned into packs, and a task gets one pack from each side. A text is therefore shuffled
once per pack of the other side rather than once per window, and tasks emit only matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.subsequences import WORD_BITS, pair_ratios

MAX_WINDOW_WIDTH = 10
# Above this average replication factor, shuffling the windows is cheaper than shuffling the texts.
MOST_COPIES = 32
# To keep all cores busy, packs can shrink to this fraction of their target size.
_MIN_SHARE = 1 / 16
_PROBE_BATCH_SIZE = 2**12
_PAIR_BATCH_SIZE = 2**18
_MAX_BUCKET_BITS = 23
# The prefilters hash characters into this many buckets. Collisions can only cause false positives.
_LETTERS = 32


class _CircularTexts:
    """Circular strings concatenated into flat arrays.

    Each character has a code point in `codes`, a text index in `owners` and a position in `places`.
    """

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].combine_chunks()
        self.texts = rows["text"].combine_chunks()
        self.min_ratio, texts = rows["min_ratio"][0].as_py(), self.texts.to_pylist()
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self.slack = self.lengths * (1 - self.min_ratio / 100) + 1e-6
        self.codes = np.frombuffer(
            "$".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.owners = np.arange(len(texts), dtype=np.uint32).repeat(self.lengths + 1)
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.places = (
            np.arange(len(self.codes)) - (self.ends - self.lengths)[self.owners]
        )

    def _span(self, size: int) -> Iterator[np.ndarray]:
        """Yield the code points with each text rotated left by 0 to `size - 1` positions."""
        chars = self.codes.astype(np.uint64)
        for _ in range(size):
            yield chars
            first_chars = chars[self.ends - self.lengths]
            chars = np.roll(chars, -1)
            chars[self.ends] = first_chars

    def windows(self, probing: bool, bits: int) -> np.ndarray:
        """Hash the window for each start and deletion position, encoding whether the deletion is on the probe side."""
        edit_spacing = self.min_ratio / max(100 - self.min_ratio, 1)
        width = int(min(edit_spacing + 1, MAX_WINDOW_WIDTH))
        first_deletion = int(min(edit_spacing / 2 + 1, MAX_WINDOW_WIDTH)) + 1
        deletions = [*range(first_deletion, width + 2), *([] if probing else [1])]
        probe_salt, *weights = np.random.default_rng(1).integers(
            2**64, size=width + 1, dtype=np.uint64
        )
        window_hash = sum(
            chars * weight
            for chars, weight in zip(self._span(width + 1), [0, *weights])
        )
        hashes = np.empty((len(self.codes), len(deletions)), np.uint64)
        if not probing:
            hashes[:, -1] = window_hash + probe_salt
        for pos, (weight, (restored, deleted)) in enumerate(
            zip(weights, pairwise(self._span(width + 1))), start=2
        ):
            window_hash += (restored - deleted) * weight
            if pos in deletions:
                hashes[:, deletions.index(pos)] = (
                    window_hash + probe_salt
                    if probing and pos <= width
                    else window_hash
                )
        hashes >>= 64 - bits
        return hashes.view(np.int64)

    def letter_flags(self) -> np.ndarray:
        """Flag whether each hashed character occurs in a text at least once, twice and so on, up to four times.

        A single insertion or deletion changes at most one flag.
        """
        flat_indices = self.owners.astype(np.int64) * _LETTERS + self.codes % _LETTERS
        counts = np.bincount(
            flat_indices, minlength=len(self.lengths) * _LETTERS
        ).reshape(-1, _LETTERS)
        return np.hstack([counts > threshold for threshold in range(4)])

    def first_letters(self) -> np.ndarray:
        """Return the first `WORD_BITS` hashed characters by position and text, numbered from 1 and padded with 0."""
        chars = np.zeros((WORD_BITS, len(self.lengths)), np.uint8)
        in_prefix = self.places < np.minimum(self.lengths, WORD_BITS)[self.owners]
        chars[self.places[in_prefix], self.owners[in_prefix]] = (
            self.codes[in_prefix] % _LETTERS + 1
        )
        return chars


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


class _InvertedIndex(_CircularTexts):
    """An inverted index from window hashes to texts. Hash collisions only add candidate pairs to verify."""

    def __init__(self, rows: pa.Table):
        super().__init__(rows)
        self.bits = min(len(self.codes).bit_length() + 4, _MAX_BUCKET_BITS)
        postings = self.windows(False, self.bits)
        postings <<= 32
        postings |= self.owners[:, None]
        postings = _distinct(postings.ravel())
        self.listed = postings.astype(np.int32)
        postings >>= 32
        self.starts = np.r_[0, np.bincount(postings, minlength=2**self.bits).cumsum()]
        flags = self.letter_flags()
        self.telling = np.argsort(abs(flags.mean(axis=0) - 0.5))[:WORD_BITS]
        self.outlines, self.letters = self._outlines(flags), self.first_letters()

    def _outlines(self, flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags[:, self.telling]).view(np.uint64)

    def candidates(
        self, probes: _CircularTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of probes and indexed texts that share a window and pass the similarity prefilters."""
        windows = probes.windows(True, self.bits)
        window_probes = probes.owners.repeat(windows.shape[1]).astype(np.int64)
        posting_starts = self.starts[windows.ravel()]
        sizes = self.starts[windows.ravel() + 1] - posting_starts
        pair_offsets = sizes.cumsum() - sizes
        signatures = self._outlines(probes.letter_flags())
        position_masks = np.zeros((len(signatures), _LETTERS + 1), np.uint64)
        for pos, chars in enumerate(probes.first_letters()[: probes.lengths.max()]):
            position_masks[np.arange(len(chars)), chars] |= np.uint64(1 << pos)
        position_masks[:, 0] = 0
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(pair_offsets // _PAIR_BATCH_SIZE)) + 1,
                len(sizes),
            ]
        ):
            probe_idx = window_probes[start:end].repeat(sizes[start:end])
            offsets = (
                posting_starts[start:end]
                - pair_offsets[start:end]
                + pair_offsets[start]
            ).repeat(sizes[start:end])
            target_idx = self.listed[offsets + np.arange(len(offsets))].astype(np.int64)
            hamming_distance = np.bitwise_count(
                signatures[probe_idx] ^ self.outlines[target_idx]
            )
            in_range = np.flatnonzero(
                hamming_distance <= probes.slack[probe_idx] + self.slack[target_idx]
            )
            probe_idx, target_idx = np.divmod(
                _distinct(probe_idx[in_range] << 32 | target_idx[in_range]), 2**32
            )
            could_match = self._could_match(
                probes, position_masks, probe_idx, target_idx
            )
            yield probe_idx[could_match], target_idx[could_match]

    def _could_match(
        self,
        probes: _CircularTexts,
        position_masks: np.ndarray,
        probe_idx: np.ndarray,
        target_idx: np.ndarray,
    ) -> np.ndarray:
        """Prefilter pairs by the longest common subsequence of their prefixes, assuming all later characters match."""
        lengths = np.stack([probes.lengths[probe_idx], self.lengths[target_idx]])
        unmatched = np.full(len(probe_idx), ~np.uint64(0))
        row_offsets = probe_idx * position_masks.shape[1]
        for chars in self.letters[: lengths[1].max(initial=0)]:
            hits = unmatched & position_masks.take(row_offsets + chars[target_idx])
            unmatched = (unmatched + hits) | (unmatched - hits)
        max_lcs = np.bitwise_count(~unmatched) + np.maximum(lengths - WORD_BITS, 0).sum(
            axis=0
        )
        min_distance = lengths.sum(axis=0) - 2 * np.minimum(
            max_lcs, lengths.min(axis=0)
        )
        return min_distance <= probes.slack[probe_idx] + self.slack[target_idx]


def _match_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(list(batches))
    is_probe = rows["probes"].to_numpy()
    probe_rows = rows.filter(is_probe)
    target_rows = rows.filter(~is_probe)
    if not (len(probe_rows) and len(target_rows)):
        return
    index = _InvertedIndex(target_rows)
    only_nearest = target_rows["only_nearest"].to_numpy()
    for start in range(0, len(probe_rows), _PROBE_BATCH_SIZE):
        probes = _CircularTexts(probe_rows.slice(start, _PROBE_BATCH_SIZE))
        best_ratios = np.zeros(len(probes.ids))
        for probe_idx, target_idx in index.candidates(probes):
            ratios = pair_ratios(
                probes.texts.take(probe_idx), index.texts.take(target_idx)
            ).to_numpy()
            np.maximum.at(best_ratios, probe_idx, ratios * only_nearest[target_idx])
            is_match = ratios >= np.maximum(
                probes.min_ratio, best_ratios[probe_idx] * only_nearest[target_idx]
            )
            yield pa.record_batch(
                {
                    "id": probes.ids.take(probe_idx[is_match]),
                    "offered_id": index.ids.take(target_idx[is_match]),
                }
            )


def with_pack_counts(blocks: DataFrame, pack_characters: int) -> DataFrame:
    """Add `probe_packs`, `offer_packs` and the `packed` flag to each block, based on its character count per side."""
    target_tiles = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    ideal_size = f"sqrt(double(probe_characters) * offer_characters / {target_tiles})"
    pack_size = f"least(greatest({ideal_size}, {pack_characters * _MIN_SHARE}), {pack_characters})"
    return (
        blocks.selectExpr(
            "*",
            *(
                f"ceil({side}_characters / {pack_size}) as {side}_packs"
                for side in ("probe", "offer")
            ),
        )
        .selectExpr(
            "*",
            "probe_characters * offer_packs + offer_characters * probe_packs as copied",
        )
        .selectExpr(
            "*",
            f"copied <= {MOST_COPIES} * (probe_characters + offer_characters) as packed",
        )
    )


def packed_matches(
    asking: DataFrame, offered: DataFrame, full_pack_count: float
) -> DataFrame:
    """Return `id` and `offered_id` for each pair in the same block that meets `min_ratio`; duplicates are possible.

    Both inputs have `id`, `block`, `text`, `min_ratio` and their block's pack counts. `full_pack_count` is their
    size after replication, in full packs. `offered` also has an `only_nearest` flag: a flagged row may be omitted
    when another flagged row is nearer to the probe.
    """

    def replicate_to_tiles(
        texts: DataFrame, side: str, other_side: str, *flags: str
    ) -> DataFrame:
        packs = (
            f"pmod(id, {side}_packs) as {side}_pack",
            f"explode(sequence(0, {other_side}_packs - 1)) as {other_side}_pack",
        )
        return texts.selectExpr("block", *packs, "id", "text", "min_ratio", *flags)

    tile_key = ["block", "probe_pack", "offer_pack"]
    num_partitions = max(
        2 * asking.sparkSession.sparkContext.defaultParallelism,
        math.ceil(full_pack_count),
    )
    probes = replicate_to_tiles(
        asking, "probe", "offer", "true as probes", "false as only_nearest"
    )
    combined = probes.unionByName(
        replicate_to_tiles(offered, "offer", "probe", "false as probes", "only_nearest")
    )
    # Group by the hash first: grouping sorts, and block names share prefixes that are slow to compare.
    repartitioned = combined.repartition(num_partitions, *tile_key).withColumn(
        "tile", F.xxhash64(*tile_key)
    )
    return repartitioned.groupBy("tile", *tile_key).applyInArrow(
        _match_packs, "id long, offered_id long"
    )
