"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense rows.

The trees are *oblivious*: all nodes at a level share the same split. This limits overfitting and
assigns a batch of rows to leaves with one comparison per level.
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_BINS = 32

_LEAF_PENALTY = 1.0
# Isotonic steps are flat, so blend in the raw probability to preserve ranking within a step.
_RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble with a split feature and threshold per tree level, and log-odds per leaf."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds as the prior plus the sum of its leaf values."""
        total = np.full(len(rows), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves[
                (rows[:, features] > thresholds) @ (1 << np.arange(TREE_DEPTH))
            ]
        return total


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with an isotonic curve mapping their log-odds to observed positive rates."""

    trees: BoostedTrees
    knots: np.ndarray
    shares: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the calibrated probability of label 1 for each row."""
        log_odds = self.trees.log_odds(rows)
        calibrated = np.interp(log_odds, self.knots, self.shares)
        return (1 - _RAW_SCORE_WEIGHT) * calibrated + _RAW_SCORE_WEIGHT * _logistic(
            log_odds
        )


def fit_calibrated_trees(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> CalibratedTrees:
    """Fit the trees on all rows and the calibration curve on out-of-fold predictions."""
    trees = fit_trees(rows, labels)
    if len(np.unique(labels)) < 2:
        prior = np.array([trees.prior])
        return CalibratedTrees(trees, prior, np.array([labels.max(initial=0)], float))
    oof_scores = np.zeros(len(rows))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        oof_scores[is_holdout] = fit_trees(
            rows[~is_holdout], labels[~is_holdout]
        ).log_odds(rows[is_holdout])
    return CalibratedTrees(trees, *fit_isotonic_curve(oof_scores, labels))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Minimise the logistic loss using Newton boosting with histogram-based splits."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_trees = NUM_TREES if 0 < labels.sum() < len(labels) else 0
    features = np.zeros((num_trees, TREE_DEPTH), int)
    thresholds = np.zeros((num_trees, TREE_DEPTH))
    leaves = np.zeros((num_trees, 1 << TREE_DEPTH))
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )

    log_odds = np.full(len(rows), prior)
    for tree in range(num_trees):
        probabilities = _logistic(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        leaf_idx = np.zeros(len(rows), int)
        for level in range(TREE_DEPTH):
            feature, split_bin = _find_best_split(
                bins, leaf_idx, 1 << level, residuals, hessians
            )
            features[tree, level], thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            leaf_idx += (bins[feature] > split_bin) << level
        residual_sums, hessian_sums = (
            np.bincount(leaf_idx, values, 1 << TREE_DEPTH)
            for values in (residuals, hessians)
        )
        leaves[tree] = LEARNING_RATE * residual_sums / (hessian_sums + _LEAF_PENALTY)
        log_odds += leaves[tree][leaf_idx]
    return BoostedTrees(prior, features, thresholds, leaves)


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators; return its knots and values."""
    unique_scores, score_idx = np.unique(scores, return_inverse=True)
    steps: list[tuple[float, float, float, float]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(score_idx, labels), np.bincount(score_idx)
    ):
        low = high
        while steps and steps[-1][2] * count >= positives * steps[-1][3]:
            low, _, prev_positives, prev_count = steps.pop()
            positives = positives + prev_positives
            count = count + prev_count
        steps.append((low, high, positives, count))
    step_array = np.array(steps)
    return step_array[:, :2].ravel(), np.repeat(step_array[:, 2] / step_array[:, 3], 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS - 1`` edges, sampled evenly from the midpoints between distinct values."""
    unique_values = np.unique(values)
    if len(unique_values) < 2:
        return np.full(NUM_BINS - 1, np.inf)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).round().astype(int)
    ]


def _find_best_split(
    bins: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and split bin with the highest total gain over all nodes of a level."""
    histogram_idx = bins + node_idx * NUM_BINS

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.array(
            [np.bincount(idx, values, num_nodes * NUM_BINS) for idx in histogram_idx]
        )
        return sums.reshape(len(bins), num_nodes, NUM_BINS).cumsum(axis=2)

    residual_sums = build_cumulative_histogram(residuals)
    hessian_sums = build_cumulative_histogram(hessians)
    left_gain = residual_sums**2 / (hessian_sums + _LEAF_PENALTY)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _LEAF_PENALTY
    )
    gains = (left_gain + right_gain).sum(axis=1)[:, :-1]
    return np.unravel_index(gains.argmax(), gains.shape)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
