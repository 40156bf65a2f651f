"""Exact top-k inner product search within score windows, scanning a few dimensions at a time.

Implements branch and bound on vertically decomposed data (BOND; de Vries et al., 2002). Columns
are scanned in descending order of the anchor's absolute weights. Per-column minima and maxima
bound the contribution of the remaining columns, and rows that can no longer reach the top k of
any window are pruned before the next columns are scanned.
"""

from collections.abc import Callable, Sequence

import numpy as np

# Inclusive (min, max) score range.
ScoreWindow = tuple[int, int]

_COLUMNS_PER_STEP = 8
# Integer sums below these limits are exact in float32/float64, with one spare bit for differences.
_EXACT_IN_SINGLES = 2.0**23
_EXACT_IN_DOUBLES = 2.0**52
# Gathering one cell from a column costs as much as scanning this many cells sequentially.
_GATHER_COST = 4


class ColumnBlock:
    """Integer vectors in columnar layout. ``cells_read`` counts the cells accessed by searches."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.columns = np.ascontiguousarray(vectors.T, np.float64)
        self.extremes = np.stack((self.columns.min(axis=1), self.columns.max(axis=1)))
        if np.abs(self.extremes).max() < _EXACT_IN_SINGLES:
            self.columns = self.columns.astype(np.float32)
        self.cells_read = 0

    def best_within(
        self,
        anchor: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """Return the top ``k`` candidates in each window as ``(row, score)`` pairs.

        ``candidates`` is a bitmap over the rows. Ties are broken by row order.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        with np.errstate(over="ignore"):
            score_bound = np.abs(anchor) @ np.abs(self.extremes).max(axis=0)
        to_exact = (
            np.asarray if score_bound < _EXACT_IN_DOUBLES else np.frompyfunc(int, 1, 1)
        )
        weights = to_exact(anchor[order])
        contributions = np.sort(weights * to_exact(self.extremes[:, order]), axis=0)
        gain_bounds = contributions.sum(axis=1, keepdims=True) - contributions.cumsum(
            axis=1
        )

        fits_float32 = np.abs(anchor).max(initial=score_bound) < _EXACT_IN_SINGLES
        factors = weights.astype(np.float32) if fits_float32 else weights
        rows = np.flatnonzero(candidates)
        scores = to_exact(np.zeros(len(rows)))
        for start in range(0, len(order), _COLUMNS_PER_STEP):
            step = slice(start, start + _COLUMNS_PER_STEP)
            scores += self._products(order[step], factors[step], rows, to_exact)
            min_gain, max_gain = gain_bounds[:, step][:, -1]
            keep_mask = _candidate_bitmap(scores, min_gain, max_gain, windows, k)
            if not keep_mask.all():
                indices = np.flatnonzero(keep_mask)
                rows, scores = rows.take(indices), scores.take(indices)

        ranking = np.argsort(-scores, kind="stable")
        rows, scores = rows[ranking], scores[ranking]
        top_k = (
            np.flatnonzero((scores >= low) & (scores <= high))[:k]
            for low, high in windows
        )
        return [[(int(rows[i]), int(scores[i])) for i in indices] for indices in top_k]

    def _products(
        self,
        dimensions: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
        to_exact: Callable,
    ) -> np.ndarray:
        """Compute the partial inner products of ``rows`` over ``dimensions``."""
        n_rows = self.columns.shape[1]
        if _GATHER_COST * len(rows) > n_rows:
            self.cells_read += len(dimensions) * n_rows
            return (weights @ to_exact(self.columns[dimensions])).take(rows)
        self.cells_read += len(dimensions) * len(rows)
        return weights @ to_exact(
            self.columns.take(dimensions[:, None] * n_rows + rows)
        )


def _candidate_bitmap(
    scores: np.ndarray,
    min_gain: float,
    max_gain: float,
    windows: Sequence[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Flag rows that can still reach a window's top ``k``, given bounds on the remaining gain."""
    keep_mask = np.zeros(len(scores), bool)
    for low, high in windows:
        threshold = low
        if low - min_gain <= high - max_gain:
            # Once k rows are guaranteed to be in the window, the k-th best sets the threshold.
            in_window = scores[(scores >= low - min_gain) & (scores <= high - max_gain)]
            threshold = (
                np.partition(in_window, -k)[-k] + min_gain
                if len(in_window) >= k
                else low
            )
        keep_mask |= (scores >= threshold - max_gain) & (scores <= high - min_gain)
        if keep_mask.all():
            break
    return keep_mask
