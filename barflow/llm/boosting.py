"""Gradient-boosted trees and isotonic calibration for dense feature matrices of bounded size."""

from statistics import fmean
from typing import NamedTuple

import numpy as np

_BINS = 64
_RIDGE = 1.0


class Tree(NamedTuple):
    """A complete binary tree: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = np.arange(len(inputs))
        nodes = np.zeros(len(inputs), np.int64)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (inputs[rows, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


class BoostedTrees(NamedTuple):
    """An additive tree ensemble that predicts log odds."""

    prior: float
    trees: list[Tree]

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return sum(
            (tree.predict(inputs) for tree in self.trees),
            np.full(len(inputs), self.prior),
        )


class Calibration(NamedTuple):
    """A non-decreasing mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def apply(self, margins: np.ndarray) -> np.ndarray:
        """Map margins to probabilities by linear interpolation, clipping to the fitted range."""
        return np.interp(margins, self.margins, self.probabilities)


def fit_calibrated(
    inputs: np.ndarray, labels: np.ndarray, folds: np.ndarray, trees_per_fold: int = 25
) -> tuple[BoostedTrees, Calibration]:
    """Fit one model per held-out fold, average them, and calibrate on out-of-fold margins."""
    models, margins = [], np.zeros(len(labels))
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        train_mask = holdout_mask if holdout_mask.all() else ~holdout_mask
        models.append(
            fit_trees(inputs[train_mask], labels[train_mask], trees=trees_per_fold)
        )
        margins[holdout_mask] = models[-1].margins(inputs[holdout_mask])
    trees = [
        t._replace(leaves=t.leaves / len(models))
        for model in models
        for t in model.trees
    ]
    prior = fmean(model.prior for model in models)
    return BoostedTrees(prior, trees), fit_isotonic(margins, labels)


def fit_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    edges = np.stack([_bin_edges(column) for column in inputs.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, inputs.T, strict=True)], axis=1
    )
    model = BoostedTrees(
        float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))), []
    )
    margins = model.margins(inputs)
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-margins))
        tree = _grow_tree(bins, edges, labels - probs, probs * (1 - probs), depth)
        model.trees.append(tree._replace(leaves=rate * tree.leaves))
        margins += model.trees[-1].predict(inputs)
    return model


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
    points, groups, sizes = np.unique(margins, return_inverse=True, return_counts=True)
    pools: list[tuple[float, float, float, int]] = []
    for point, n_pos, size in zip(
        points, np.bincount(groups, labels), sizes, strict=True
    ):
        first = point
        while pools and pools[-1][2] * size >= n_pos * pools[-1][3]:
            first, _, prev_n_pos, prev_size = pools.pop()
            n_pos, size = n_pos + prev_n_pos, size + prev_size
        pools.append((first, point, n_pos, size))
    curve = {
        end: n_pos / size for first, last, n_pos, size in pools for end in (first, last)
    }
    return Calibration(np.array(list(curve)), np.array(list(curve.values())))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.concatenate((midpoints, np.full(_BINS - len(midpoints), np.inf)))


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    n_rows, n_features = bins.shape
    flat_bins = bins + np.arange(n_features) * _BINS
    nodes, features, thresholds = np.zeros(n_rows, np.int64), [], []
    for level in range(depth):
        hist_indices = (nodes[:, None] * edges.size + flat_bins).ravel()
        resid_sum, hess_sum = (
            np.bincount(
                hist_indices, np.repeat(values, n_features), edges.size << level
            )
            .reshape(-1, n_features, _BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        # Splitting at the last bin sends every row left, which is equivalent to no split.
        gains = resid_sum**2 / (hess_sum + _RIDGE)
        gains += (resid_sum[:, :, -1:] - resid_sum) ** 2 / (
            hess_sum[:, :, -1:] - hess_sum + _RIDGE
        )
        feature, split_bin = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), _BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        nodes = 2 * nodes + (bins[np.arange(n_rows), feature[nodes]] > split_bin[nodes])
    resid_sum, hess_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        resid_sum / (hess_sum + _RIDGE),
    )
