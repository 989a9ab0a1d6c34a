"""Gradient-boosted trees for binary classification, fitted on a bounded sample (Friedman, 2001)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matchweave.llm.training import prior_log_odds, sigmoid

BINS = 128
LEAF_RIDGE = 1.0
MIN_SPLIT_GAIN = 0.5

# A split condition on a decision path: (feature index, threshold, whether the value is above the threshold).
Test = tuple[int, float, bool]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per row in heap order. Nodes without a split have an infinite threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        flat_values = rows.ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(rows), np.intp)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (flat_values[row_starts + features[nodes]] > thresholds[nodes])
                )
            total += leaves[nodes - len(features)]
        return total

    def paths(self) -> Iterator[tuple[Test, ...]]:
        """Yield the decision path to each reachable non-root node of every tree."""
        for features, thresholds in zip(
            self.features.tolist(), self.thresholds.tolist()
        ):
            node_paths: dict[int, tuple[Test, ...]] = {0: ()}
            for node, (feature, threshold) in enumerate(zip(features, thresholds)):
                if node in node_paths and threshold < np.inf:
                    for is_above in (False, True):
                        node_paths[2 * node + 1 + is_above] = path = (
                            *node_paths[node],
                            (feature, threshold, is_above),
                        )
                        yield path


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Assign values to bins using both quantile and equal-width edges.

    Quantile edges resolve dense regions; equal-width edges keep a bin from spanning a gap between two classes.
    """
    fractions = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    edges = np.r_[
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    ]
    return np.searchsorted(np.unique(edges), values)


def _split_gains(
    hist_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
) -> np.ndarray:
    """Return the gain from splitting after each bin of one feature, indexed by node and bin."""
    left_residual, left_hessian = (
        np.bincount(hist_indices, values, num_nodes * BINS)
        .reshape(num_nodes, BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    residual_sum = left_residual[:, -1:]
    hessian_sum = left_hessian[:, -1:]
    child_scores = left_residual**2 / (left_hessian + LEAF_RIDGE) + (
        residual_sum - left_residual
    ) ** 2 / (hessian_sum - left_hessian + LEAF_RIDGE)
    return child_scores - residual_sum**2 / (hessian_sum + LEAF_RIDGE)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    feature_share: float = 0.6,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss. Features are subsampled per tree with a fixed seed."""
    features = np.zeros((trees, 2**depth - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    model = BoostedTrees(
        prior_log_odds(labels), features, thresholds, np.zeros((trees, 2**depth))
    )
    if not len(rows):
        return model
    bins = [_bin_values(column) for column in rows.T]
    log_odds = np.full(len(rows), model.base)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        row_nodes = np.zeros(len(rows), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            hist_offsets = row_nodes * BINS
            gains = np.hstack(
                [
                    _split_gains(
                        hist_offsets + bins[feature], residuals, hessians, num_nodes
                    )
                    for feature in sampled_features
                ]
            )
            is_above = np.zeros(len(rows), bool)
            for node in np.flatnonzero(gains.max(axis=1) > MIN_SPLIT_GAIN):
                best_index, split_bin = divmod(gains[node].argmax(), BINS)
                feature, row_indices = sampled_features[best_index], np.flatnonzero(
                    row_nodes == node
                )
                is_above[row_indices] = right_mask = (
                    bins[feature][row_indices] > split_bin
                )
                values = rows[row_indices, feature]
                features[tree, num_nodes - 1 + node] = feature
                thresholds[tree, num_nodes - 1 + node] = (
                    values[~right_mask].max() + values[right_mask].min()
                ) / 2
            row_nodes = 2 * row_nodes + is_above
        residual_sum, hessian_sum = (
            np.bincount(row_nodes, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = rate * residual_sum / (hessian_sum + LEAF_RIDGE)
        log_odds += model.leaves[tree, row_nodes]
    return model
