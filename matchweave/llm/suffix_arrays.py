"""Per-shard suffix array and LCP array construction, and merging of sorted runs across shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from matchweave.llm.arrays import changes

LANE_SYMBOLS = 64
MAX_COMPARISON_WIDTH = 256


def append_sentinels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a unique sentinel to each text's bytes so that matches cannot cross text boundaries."""
    return np.insert(
        data.astype(np.int32), offsets[1:], 256 + np.arange(len(offsets) - 1)
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of the output of `append_sentinels` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first `depth` symbols form a group, whose rank is its first index in the array. Each
    pass sorts only the groups that still have ties, by the rank of the suffix `depth` positions ahead, which doubles
    the depth.
    """
    size = len(symbols)
    bits_per_symbol = int(symbols.max()).bit_length()
    depth = 63 // bits_per_symbol
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, depth))
    for offset in range(depth):
        keys = keys << bits_per_symbol | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_group_start = changes(keys[sort_indices])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return order


def _extend_common_prefixes(
    padded: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each suffix pair, extending the already matched prefix `lengths` in place."""
    pending = np.flatnonzero(
        padded[left_starts + lengths] == padded[right_starts + lengths]
    )
    width = 4
    while len(pending):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left_starts[pending] + lengths[pending]]
            != windows[right_starts[pending] + lengths[pending]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(4 * width, MAX_COMPARISON_WIDTH)
    return lengths


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `order` and its predecessor (Kasai et al., 2001).

    In text order, the LCP decreases by at most one from one suffix to the next, so each comparison resumes from that
    bound. The text is split into lanes that are scanned in lockstep to vectorize the loop.
    """
    predecessors = np.empty_like(order)
    lengths = np.zeros_like(order)
    predecessors[order] = np.roll(order, 1)
    padded = np.pad(symbols, (0, MAX_COMPARISON_WIDTH))
    for step in range(LANE_SYMBOLS if len(order) > 1 else 0):
        positions = np.arange(step, len(order), LANE_SYMBOLS)
        lengths[positions] = _extend_common_prefixes(
            padded,
            positions,
            predecessors[positions],
            np.maximum(lengths[positions - 1] - 1, 0),
        )
    return lengths[order]


def merge_sorted_runs(runs: Sequence[np.ndarray], field: str) -> np.ndarray:
    """Merge runs sorted by `field` pairwise, using binary search to find the insertion points."""
    if len(runs) == 1:
        return runs[0]
    left = merge_sorted_runs(runs[: len(runs) // 2], field)
    right = merge_sorted_runs(runs[len(runs) // 2 :], field)
    return np.insert(left, np.searchsorted(left[field], right[field]), right)
