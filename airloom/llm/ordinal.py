"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each row. Ordered thresholds convert the score into grade
probabilities: ``P(grade >= k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_PRIOR_ROWS = 10
_PRESENCE_SCALE = 0.4
# Approximate per-row curvature of the loss near its minimum. Only affects the iteration count.
_ROW_CURVATURE = 0.001
# Absolute and relative convergence tolerances on the loss reduction per step. Both must be met.
_LEAST_GAIN, _LEAST_GAIN_SHARE = 0.02, 1e-4
_FOLDS = 5
_CALIBRATION_RIDGE = 0.1
_BLOCK_ENTRIES = 1 << 19


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def blocks(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield views of the entries in blocks, to limit the memory used by intermediate arrays."""
        for start in range(0, len(self.row), _BLOCK_ENTRIES):
            block = slice(start, start + _BLOCK_ENTRIES)
            yield self.row[block], self.feature[block], self.value[block]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of feature weights."""
        sums = np.zeros(self.n_rows)
        for row, feature, value in self.blocks():
            sums += np.bincount(row, value * weights.take(feature), self.n_rows)
        return sums

    def transposed_times(
        self, vector: np.ndarray, n_features: int, power: int = 1
    ) -> np.ndarray:
        """Multiply the transpose by ``vector``, raising its non-zero entries to ``power`` first."""
        sums = np.zeros(n_features)
        for row, feature, value in self.blocks():
            sums += np.bincount(feature, value**power * vector.take(row), n_features)
        return sums

    def where(self, row_mask: np.ndarray, feature_mask: np.ndarray) -> SparseRows:
        """Return the submatrix selected by the masks, with rows and features reindexed."""
        keep = row_mask[self.row] & feature_mask[self.feature]
        row_index, feature_index = (
            mask.cumsum(dtype=np.int32) - 1 for mask in (row_mask, feature_mask)
        )
        entries = (
            row_index[self.row[keep]],
            feature_index[self.feature[keep]],
            self.value[keep],
        )
        return SparseRows(int(row_mask.sum()), *entries)


class OrdinalModel(NamedTuple):
    """Sorted ``grades``, ascending ``thresholds`` between adjacent grades, and ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return ``P(grade >= k)`` for each row and each grade ``k``."""
        tail_probs = _sigmoid(rows.times(self.weights)[:, None] - self.thresholds)
        return np.hstack([np.ones((rows.n_rows, 1)), tail_probs])

    def expected_grades(self, tail_probs: np.ndarray) -> np.ndarray:
        """Compute expected grades from the output of ``tail_probabilities``."""
        return tail_probs @ np.diff(self.grades, prepend=0)


def fit_ordinal(
    rows: SparseRows, ratings: np.ndarray, n_features: int, ridge: float, min_z: float
) -> OrdinalModel:
    """Fit the weights, then calibrate the thresholds by cross-validation.

    ``ratings`` must have at least two distinct values. Weights of rare words overfit, so training
    rows lie further from the thresholds than new rows will. Each threshold is therefore shifted to
    where held-out rows are equally likely to be rated above or below it (following Platt, 1999).
    """
    model = _fit_max_likelihood(
        rows, np.ones(rows.n_rows, bool), ratings, n_features, ridge, min_z
    )
    # Assign folds by content so that duplicates cannot leak between training and held-out rows.
    folds = (
        rows.times(np.random.default_rng(0).random(n_features)).view(np.int64) % _FOLDS
    )
    margins = np.full((rows.n_rows, len(model.thresholds)), np.nan)
    for fold in np.unique(folds):
        train_mask = folds != fold
        if np.isin(model.grades, ratings[train_mask]).all():
            fit = _fit_max_likelihood(
                rows, train_mask, ratings, n_features, ridge, min_z
            )
            margins[~train_mask] = (
                rows.times(fit.weights)[~train_mask, None] - fit.thresholds
            )
    is_scored = ~np.isnan(margins[:, 0])
    shifts = [
        _calibrate_threshold(grade_margins, ratings[is_scored] >= grade)
        for grade_margins, grade in zip(
            margins[is_scored].T, model.grades[1:], strict=True
        )
    ]
    # If two thresholds cross, clamp the lower grade's threshold to keep them monotonic.
    return model._replace(
        thresholds=np.minimum.accumulate((model.thresholds + shifts)[::-1])[::-1]
    )


def _calibrate_threshold(margins: np.ndarray, is_above: np.ndarray) -> float:
    """Fit a logistic curve with slope > 1 and return its midpoint, or 0 if a class is empty."""
    if is_above.all() or not is_above.any():
        return 0.0

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        midpoint, raw_slope = parameters
        slope = 1 + np.logaddexp(0, raw_slope)
        distances = margins - midpoint
        loss = np.logaddexp(0, np.where(is_above, -slope, slope) * distances).sum()
        errors = _sigmoid(slope * distances) - is_above
        gradient = np.array(
            [-slope * errors.sum(), _sigmoid(raw_slope) * (errors @ distances)]
        )
        ridge_gradient = _CALIBRATION_RIDGE * parameters
        return loss + ridge_gradient @ parameters / 2, gradient + ridge_gradient

    return _minimise(objective, np.zeros(2))[0]


def _fit_max_likelihood(
    rows: SparseRows,
    train_mask: np.ndarray,
    ratings: np.ndarray,
    n_features: int,
    ridge: float,
    min_z: float,
) -> OrdinalModel:
    """Maximise the ridge-penalised likelihood of ``ratings`` on the rows in ``train_mask``.

    Only features whose association with the ratings has a z-score above ``min_z`` are selected,
    which stops the many rare words from fitting noise. The more informative a feature's value or
    presence is, the less its weight is penalised (following Wang and Manning, 2012). A few words
    that never occur in good texts can therefore outweigh all the others.
    """
    grades, ranks = np.unique(ratings[train_mask], return_inverse=True)
    scales = _association(rows, train_mask, ranks, n_features, min_z)
    for grade in grades[1:]:
        class_masks = train_mask & [ratings < grade, ratings >= grade]
        np.maximum(
            scales, _exclusivity(rows, class_masks, n_features, min_z), out=scales
        )
    selected = scales > 0
    design = rows.where(train_mask, selected)
    n_selected = int(selected.sum())
    design.value[:] *= scales[selected][design.feature]

    def to_thresholds(raw_cuts: np.ndarray) -> np.ndarray:
        """Build thresholds from the first threshold and the log gaps, which keeps them ordered."""
        return np.cumsum([raw_cuts[0], *np.exp(raw_cuts[1:])])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_selected]
        raw_cuts = parameters[n_selected:]
        cuts = np.r_[-np.inf, to_thresholds(raw_cuts), np.inf]
        scores = design.times(weights)
        low = cuts[ranks] - scores
        high = cuts[ranks + 1] - scores
        gap = np.diff(cuts)[ranks]
        loss = np.logaddexp(0, low) + np.logaddexp(0, -high) - np.log(-np.expm1(-gap))
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_low = _sigmoid(low) + gap_term
        grad_high = -_sigmoid(-high) - gap_term
        grad_thresholds = (
            np.bincount(ranks, grad_low)[1:] + np.bincount(ranks, grad_high)[:-1]
        )
        grad_raw_cuts = (
            grad_thresholds[::-1].cumsum()[::-1] * np.r_[1, np.exp(raw_cuts[1:])]
        )
        grad_weights = ridge * weights - design.transposed_times(
            grad_low + grad_high, n_selected
        )
        return (
            loss.sum() + ridge / 2 * weights @ weights,
            np.r_[grad_weights, grad_raw_cuts],
        )

    # Apply a diagonal preconditioner, as curvature differs widely between common and rare features.
    sum_squares = design.transposed_times(np.ones(design.n_rows), n_selected, power=2)
    sum_squares = np.r_[sum_squares, np.full(len(grades) - 1, design.n_rows)]
    preconditioner = (ridge + _ROW_CURVATURE * sum_squares) ** -0.5

    def preconditioned_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(point * preconditioner)
        return loss, gradient * preconditioner

    solution = preconditioner * _minimise(
        preconditioned_objective, np.zeros(len(preconditioner))
    )
    weights = np.zeros(n_features, np.float32)
    weights[selected] = solution[:n_selected] * scales[selected]
    return OrdinalModel(grades, to_thresholds(solution[n_selected:]), weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _association(
    rows: SparseRows,
    train_mask: np.ndarray,
    ranks: np.ndarray,
    n_features: int,
    min_z: float,
) -> np.ndarray:
    """Measure each feature's association with the ratings; 0 if not significant (score test)."""
    deviations = np.zeros(rows.n_rows)
    deviations[train_mask] = (ranks - ranks.mean()) / ranks.std()
    scores = rows.transposed_times(deviations, n_features)
    significant = scores**2 > rows.transposed_times(
        (min_z * deviations) ** 2, n_features, power=2
    )
    count, value_sum = (
        rows.transposed_times(train_mask, n_features, power)[significant]
        for power in (0, 1)
    )
    strengths = np.zeros(n_features, np.float32)
    strengths[significant] = (
        np.abs(scores[significant]) / value_sum * count / (count + _PRIOR_ROWS)
    )
    return strengths


def _exclusivity(
    rows: SparseRows, class_masks: np.ndarray, n_features: int, min_z: float
) -> np.ndarray:
    """Measure how specific each feature is to one of two classes; 0 if not significant (G-test)."""
    priors = np.float32(class_masks.sum(axis=1, keepdims=True) / class_masks.sum())
    counts = np.array(
        [np.float32(rows.transposed_times(mask, n_features, 0)) for mask in class_masks]
    )
    lift = np.divide(
        counts, priors * counts.sum(axis=0), np.ones_like(counts), where=counts > 0
    )
    significant = 2 * (counts * np.log(lift)).sum(axis=0) > min_z**2
    log_freq_a, log_freq_b = np.log1p(counts / priors)
    return np.where(significant, _PRESENCE_SCALE * (log_freq_a - log_freq_b) ** 2, 0)


def _minimise(objective: Objective, point: np.ndarray) -> np.ndarray:
    """Minimise a non-negative loss with L-BFGS until the improvement is within tolerance."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        step = -_lbfgs_direction(gradient, history)
        while not (trial := objective(point + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if improvement <= min(_LEAST_GAIN, _LEAST_GAIN_SHARE * (1 + loss)):
            logger.info("a fit converged at a loss of %.4f", loss)
            return point
        if step @ grad_diff > 0:
            history.append((step, grad_diff))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
