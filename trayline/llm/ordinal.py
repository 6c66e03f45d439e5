"""Cumulative-link (proportional odds) regression on sparse rows, following McCullagh (1980).

A single weight vector scores each row, and ``P(grade >= k) = sigmoid(score - thresholds[k - 1])``.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from trayline.llm.batches import counts_to_offsets, counts_to_row_indices, row_sums

_TOLERANCE = 1e-6
_MAX_STEPS = 100
# Rows with curvature below this are excluded from the Hessian. This affects the Newton steps but not the optimum.
_MIN_CURVATURE = 1e-6
# Keeps the Hessian positive definite despite single-precision rounding in the Gram matrix.
_DAMPING = 1e-5
_ROWS_PER_CHUNK = 1024


class SparseRows(NamedTuple):
    """A CSR-style sparse feature matrix: flat column indices and values, plus the entry count of each row."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def parts(self) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield (row slice, chunk) pairs. Processing in chunks keeps temporary arrays small."""
        offsets = counts_to_offsets(self.counts)
        for start in range(0, max(len(self.counts), 1), _ROWS_PER_CHUNK):
            row_slice = slice(start, min(start + _ROWS_PER_CHUNK, len(self.counts)))
            entry_slice = slice(offsets[row_slice.start], offsets[row_slice.stop])
            yield row_slice, SparseRows(
                self.columns[entry_slice],
                self.values[entry_slice],
                self.counts[row_slice],
            )

    def only(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns and reindex them from 0."""
        index, selected = pd.Index(columns), []
        for _, chunk in self.parts():
            indices = index.get_indexer(chunk.columns)
            mask = indices >= 0
            selected.append(
                (
                    indices[mask].astype(np.int32),
                    chunk.values[mask],
                    row_sums(mask, chunk.counts),
                )
            )
        return SparseRows(*map(np.concatenate, zip(*selected)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        sums = np.zeros(len(self.counts))
        for row_slice, chunk in self.parts():
            sums[row_slice] = np.bincount(
                counts_to_row_indices(chunk.counts),
                chunk.values * weights[chunk.columns],
                len(chunk.counts),
            )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the dot product of each column with ``row_weights``."""
        sums = np.zeros(n_columns)
        for row_slice, chunk in self.parts():
            sums += np.bincount(
                chunk.columns,
                chunk.values * np.repeat(row_weights[row_slice], chunk.counts),
                n_columns,
            )
        return sums

    def add_gram(self, row_weights: np.ndarray, gram: np.ndarray) -> None:
        """Add the weighted Gram matrix of the columns to ``gram`` in place. ``row_weights`` must be non-negative."""
        for row_slice, chunk in self.parts():
            dense = np.zeros((len(chunk.counts), len(gram)), np.float32)
            sqrt_weights = np.sqrt(row_weights[row_slice])
            dense[counts_to_row_indices(chunk.counts), chunk.columns] = (
                chunk.values * np.repeat(sqrt_weights.astype(np.float32), chunk.counts)
            )
            dense = dense[sqrt_weights > 0]
            gram += dense.T @ dense


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class OrdinalModel(NamedTuple):
    """Weights for the feature ``columns``, shared by all grades, and ascending thresholds between adjacent grades."""

    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return ``P(grade >= k)`` for each row and each ``k`` from 0 to the number of grades."""
        scores = rows.only(self.columns).times(self.weights)
        return _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def _select_features(
    rows: SparseRows, grades: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns most correlated with any ``grade >= k`` indicator, and their absolute correlations."""
    columns = pd.Index(np.unique(rows.columns))
    targets = grades >= np.unique(grades)[1:, None]
    targets = targets - targets.mean(axis=1, keepdims=True)
    targets /= np.linalg.norm(targets, axis=1, keepdims=True)
    sum_squares = np.zeros(len(columns))
    covariances = np.zeros((len(targets), len(columns)))
    for row_slice, chunk in rows.parts():
        indices = columns.get_indexer(chunk.columns)
        np.add.at(sum_squares, indices, np.square(chunk.values, dtype=float))
        for covariance, target in zip(covariances, targets[:, row_slice]):
            np.add.at(
                covariance, indices, chunk.values * np.repeat(target, chunk.counts)
            )
    correlations = np.abs(covariances).max(axis=0, initial=0) / np.sqrt(sum_squares)
    top_indices = np.argsort(-correlations, kind="stable")[
        : min(max_features, np.count_nonzero(correlations))
    ]
    return columns.to_numpy()[top_indices], correlations[top_indices]


class _OrdinalLoss(NamedTuple):
    """The penalised negative log-likelihood of a parameter vector (weights followed by thresholds).

    A row's likelihood has three factors: the probability of exceeding the threshold below its grade, the probability
    of not exceeding the one above, and ``1 - exp(-gap)`` for the gap between them. The loss is therefore convex and
    tends to infinity as a gap approaches zero.
    """

    rows: SparseRows
    # Per row and threshold: 1 for the threshold just below the row's grade, -1 for the one just above, otherwise 0.
    sides: np.ndarray
    rows_per_gap: np.ndarray
    penalties: np.ndarray

    def _margins_and_gaps(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, thresholds = np.split(params, [-self.sides.shape[1]])
        return self.sides * (self.rows.times(weights)[:, None] - thresholds), np.diff(
            thresholds
        )

    def value(self, params: np.ndarray) -> float:
        """Return the loss, or infinity if the thresholds are not strictly increasing."""
        margins, gaps = self._margins_and_gaps(params)
        if (gaps <= 0).any():
            return np.inf
        gap_loss = -self.rows_per_gap @ np.log(-np.expm1(-gaps))
        return (
            np.logaddexp(0, -margins[self.sides != 0]).sum()
            + gap_loss
            + self.penalties @ params**2 / 2
        )

    def derivatives(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian at ``params``."""
        margins, gaps = self._margins_and_gaps(params)
        error_probs = _sigmoid(-margins)
        residuals = self.sides * error_probs
        curvatures = np.abs(self.sides) * error_probs * (1 - error_probs)
        curvatures[curvatures < _MIN_CURVATURE] = 0
        odds = np.exp(-gaps) / -np.expm1(-gaps)
        gap_jacobian = np.diff(np.eye(len(gaps) + 1), axis=0)
        weighted_odds = self.rows_per_gap * odds
        n_weights = len(params) - self.sides.shape[1]
        weight_gradient = -self.rows.column_sums(residuals.sum(axis=1), n_weights)
        gradient = np.concatenate(
            [weight_gradient, residuals.sum(axis=0) - weighted_odds @ gap_jacobian]
        )

        hessian = np.zeros((len(params), len(params)))
        self.rows.add_gram(curvatures.sum(axis=1), hessian[:n_weights, :n_weights])
        cross_terms = -np.stack(
            [self.rows.column_sums(curvature, n_weights) for curvature in curvatures.T]
        )
        hessian[n_weights:, :n_weights], hessian[:n_weights, n_weights:] = (
            cross_terms,
            cross_terms.T,
        )
        hessian[n_weights:, n_weights:] = (
            np.diag(curvatures.sum(axis=0))
            + gap_jacobian.T * (weighted_odds * (1 + odds)) @ gap_jacobian
        )
        hessian[np.diag_indices(len(params))] += (
            self.penalties + _DAMPING * hessian.diagonal()
        )
        return gradient + self.penalties * params, hessian


def _newton_step(
    loss: _OrdinalLoss, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and the full Newton step. Only one Hessian is held in memory at a time."""
    gradient, hessian = loss.derivatives(params)
    return gradient, -np.linalg.solve(hessian, gradient)


def _minimise(loss: _OrdinalLoss, params: np.ndarray) -> np.ndarray:
    """Minimise ``loss`` by Newton's method with a line search, stopping when the Newton decrement is small."""
    current_loss = loss.value(params)
    for _ in range(_MAX_STEPS):
        gradient, step = _newton_step(loss, params)
        if -gradient @ step <= _TOLERANCE * current_loss:
            return params
        while not (trial_loss := loss.value(params + step)) <= current_loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        # When the grades are nearly separable, a full Newton step is far too small.
        while (expanded_loss := loss.value(params + 2 * step)) < trial_loss:
            step, trial_loss = 2 * step, expanded_loss
        params, current_loss = params + step, trial_loss
    warnings.warn(
        f"The fit has not converged after {_MAX_STEPS} steps; raise the penalty.",
        stacklevel=2,
    )
    return params


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, n_grades: int, n_weights: int, penalty: float
) -> OrdinalModel:
    """Maximise the log-likelihood of ``grades`` minus an L2 term of ``penalty`` / 2 times the squared parameters.

    Few text features predict the grade, so only the ``n_weights`` most correlated columns are used. Each
    weight is divided by its correlation in the L2 term, which regularises weaker features more heavily.
    The thresholds stay ordered and finite even when a grade never occurs. In addition to the rows,
    fitting holds two ``n_weights`` x ``n_weights`` matrices in memory.
    """
    columns, correlations = _select_features(rows, grades, n_weights)
    levels = np.arange(1, n_grades)
    loss = _OrdinalLoss(
        rows.only(columns),
        sides=(grades[:, None] == levels).astype(float)
        - (grades[:, None] == levels - 1),
        rows_per_gap=np.maximum(np.bincount(grades, minlength=n_grades)[1:-1], 1),
        penalties=penalty / np.concatenate([correlations, np.ones(len(levels))]) ** 2,
    )
    fitted_params = _minimise(
        loss, np.concatenate([np.zeros(len(columns)), levels - levels.mean()])
    )
    return OrdinalModel(columns, *np.split(fitted_params, [len(columns)]))
