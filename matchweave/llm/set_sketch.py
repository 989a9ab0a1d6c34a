"""SetSketch: compact, mergeable sketches for estimating set similarity (Ertl, 2021).

Each element generates an exponentially distributed value for every register. A register stores the minimum,
quantized on a negative log scale with base `BASE`. The sketch of a union is therefore the register-wise maximum of
the sketches, and the fraction of equal registers in two sketches approximates the sets' Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from matchweave.llm.arrays import owners, splitmix64, uniform

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
# With these values, 16-bit registers cover cardinalities of 1 to 10^18 and collide by chance once in a few thousand.
BASE = 1.001
RATE = 20.0
# For a pair at the threshold: the maximum probability of sharing no LSH band, and the tolerated underestimate in
# standard errors.
MAX_MISS_PROBABILITY = 1e-5
STANDARD_ERRORS = 5


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set has all-zero registers.

    Each element generates exponentially spaced values in ascending order and assigns each to a random register. It
    stops early once its value exceeds all of its set's minima, which for large sets is usually after the first draw.
    """
    minima = np.full((len(offsets) - 1, REGISTERS), np.inf)
    set_ids = owners(offsets)
    last_values = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = max(1, num_drawn // 3)
        bits = splitmix64(
            elements + np.arange(num_drawn, num_drawn + batch_size)[:, None]
        )
        values = last_values - np.log(uniform(bits)).cumsum(axis=0)
        np.minimum.at(
            minima.ravel(),
            (set_ids * REGISTERS + (bits & (REGISTERS - 1))).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        num_drawn = num_drawn + batch_size
    levels = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / math.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood Jaccard similarity between one set and each of the others, given their sizes.

    With relative set sizes u and v, a register is greater with probability u - vJ, less with probability v - uJ and
    otherwise equal. The maximum of this joint likelihood has a closed form because `BASE` is close to 1. The
    estimate is more accurate than the fraction of equal registers, increasingly so as the sizes diverge.
    """
    num_greater = (sketch > other_sketches).sum(axis=1)
    num_less = (sketch < other_sketches).sum(axis=1)
    size_ratio = size / other_sizes
    left_term = (REGISTERS - num_greater) * size_ratio
    right_term = (REGISTERS - num_less) / size_ratio
    return (
        left_term
        + right_term
        - np.sqrt((left_term - right_term) ** 2 + 4 * num_greater * num_less)
    ) / (2 * REGISTERS)


def min_similarity_estimate(similarity: float) -> float:
    """Return the cutoff below which a pair's estimate is treated as not meeting the `similarity` threshold."""
    return (
        similarity
        - STANDARD_ERRORS * math.sqrt(similarity * (1 - similarity) / REGISTERS)
        - 2 / REGISTERS
    )


def band_width(similarity: float) -> int:
    """Return the largest LSH band width that keeps the miss rate at `similarity` within `MAX_MISS_PROBABILITY`."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (REGISTERS // width) <= MAX_MISS_PROBABILITY
        ),
        default=1,
    )
