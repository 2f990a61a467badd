"""Gradient-boosted trees with isotonic calibration, trained on a bounded sample of dense examples.

A fitted model is a few small arrays, so tasks can compute features and score them in a single pass.
"""

from dataclasses import dataclass

import numpy as np

BINS = 64
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaves; ``feature_share`` is the per-tree column sample rate."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    ridge: float = 1.0
    min_leaf: int = 3
    feature_share: float = 0.6


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees in heap order. A row goes to the right child if its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(examples))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(examples), n_trees), int)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    examples[rows, self.features[trees, node]]
                    > self.thresholds[trees, node]
                )
            )
        return self.base + self.leaves[trees, node - n_internal].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose margins are calibrated to the label frequencies of held-out examples."""

    trees: TreeEnsemble
    calibration: IsotonicCalibrator

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1. A small margin term breaks ties where calibration is flat."""
        margins = self.trees.margins(examples)
        return (1 - TIE_BREAK) * self.calibration(margins) + TIE_BREAK * sigmoid(
            margins
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_trees(
    examples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> TreeEnsemble:
    """Fit an ensemble that minimizes logistic loss, using one Newton step per tree and histogram-based splits."""
    bin_edges = np.array([_compute_bin_edges(column) for column in examples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, examples.T)]
    )
    base_margin = float(logit((labels.sum() + 1) / (len(labels) + 2)))
    margins = np.full(len(labels), base_margin)
    rng = np.random.default_rng(0)
    trees = []
    for _ in range(config.trees):
        columns = rng.permutation(len(bin_edges))[
            : int(np.ceil(config.feature_share * len(bin_edges)))
        ]
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        split_columns, split_bins, leaf_values, leaf_indices = _grow_tree(
            bins[columns], residuals, hessians, config
        )
        margins += leaf_values[leaf_indices]
        trees.append(
            (
                columns[split_columns],
                bin_edges[columns[split_columns], split_bins],
                leaf_values,
            )
        )
    return TreeEnsemble(base_margin, *map(np.array, zip(*trees)))


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, default: float = 0.5
) -> IsotonicCalibrator:
    """Fit an isotonic regression by pooling adjacent violators (PAVA). Empty input yields the constant ``default``."""
    if not len(margins):
        return IsotonicCalibrator(np.zeros(1), np.full(1, default))
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools: list[tuple[float, int, float, float]] = []
    for high, positives, size in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][0] * size >= positives * pools[-1][1]:
            pooled_positives, pooled_size, low, _ = pools.pop()
            positives = positives + pooled_positives
            size = size + pooled_size
        pools.append((positives, size, low, high))
    pool_stats = np.array(pools)
    return IsotonicCalibrator(
        pool_stats[:, 2:].ravel(), np.repeat(pool_stats[:, 0] / pool_stats[:, 1], 2)
    )


def fit_calibrated(
    examples: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    config: BoostingConfig,
    default: float = 0.5,
) -> tuple[CalibratedTrees, np.ndarray]:
    """Fit trees on all examples and calibrate them on out-of-fold margins.

    Returns the model and the calibrated out-of-fold probabilities. Examples with a negative fold are used only for
    training, which is useful for pseudo-labels.
    """
    has_fold = folds >= 0
    margins = np.zeros(len(labels))
    for fold in np.unique(folds[has_fold]):
        held_out = folds == fold
        margins[held_out] = fit_trees(
            examples[~held_out], labels[~held_out], config
        ).margins(examples[held_out])
    calibrator = fit_isotonic(margins[has_fold], labels[has_fold], default)
    return CalibratedTrees(fit_trees(examples, labels, config), calibrator), calibrator(
        margins[has_fold]
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``BINS`` upper edges, midway between distinct values. The last is infinite, so it never splits a node."""
    values = np.unique(column).astype(float)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= BINS:
        # Quantiles cover the bulk of the distribution, and the widest gaps allow splits between clusters.
        quantile_indices = np.linspace(0, len(midpoints) - 1, BINS * 3 // 4).astype(int)
        midpoints = midpoints[
            np.union1d(quantile_indices, np.argsort(-np.diff(values))[: BINS // 4 - 1])
        ]
    return np.pad(midpoints, (0, BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple:
    """Grow one tree level by level.

    Returns each internal node's split column and split bin (the last bin sent left), the leaf values and each row's
    leaf index.
    """
    rows = np.arange(bins.shape[1])
    node = np.zeros(len(rows), int)
    split_columns, split_bins = [], []
    for level in range(config.depth):
        n_nodes = 2**level
        hist_indices = node * BINS + bins
        histograms = [
            [np.bincount(idx, weights, n_nodes * BINS) for idx in hist_indices]
            for weights in (residuals, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), n_nodes, BINS))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        parent = left[..., -1:]
        left_score, right_score, parent_score = (
            s[0] ** 2 / (s[1] + config.ridge) for s in (left, parent - left, parent)
        )
        is_valid_split = np.minimum(left[2], parent[2] - left[2]) >= config.min_leaf
        gains = ((left_score + right_score - parent_score) * is_valid_split).reshape(
            n_nodes, -1
        )
        split_column, split_bin = np.divmod(
            np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), BINS - 1), BINS
        )
        node = 2 * node + (bins[split_column[node], rows] > split_bin[node])
        split_columns.append(split_column)
        split_bins.append(split_bin)
    residual_sums, hessian_sums = (
        np.bincount(node, weights, 2**config.depth) for weights in (residuals, hessians)
    )
    leaf_values = config.learning_rate * residual_sums / (hessian_sums + config.ridge)
    return np.concatenate(split_columns), np.concatenate(split_bins), leaf_values, node
