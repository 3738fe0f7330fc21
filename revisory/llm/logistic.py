"""Logistic regression on a bounded sample, with sparse features and a few dense features."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MIN_CHI_SQUARED = 6.0
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 100


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(*(array[mask] for array in self))


class LinearModel(NamedTuple):
    """Coefficients: ``weights`` for the selected sparse ``columns``, ``dense`` for dense features."""

    columns: np.ndarray
    weights: np.ndarray
    dense: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    sparse: SparseRows, dense: np.ndarray, labels: np.ndarray, training: np.ndarray
) -> tuple[LinearModel, np.ndarray]:
    """Fit on the rows where ``training`` is true; return the model and probabilities for all rows.

    Only sparse features that are significantly more frequent in positive rows are selected, so the
    many uninformative words in a long text cannot shift its score either way. Each feature is
    scaled by its naive Bayes log ratio (Wang and Manning, 2012), so the most discriminative
    features are regularized the least.
    """
    scale = _log_likelihood_ratios(sparse, labels & training, ~labels & training)
    columns = np.flatnonzero(scale)
    rows, feature_indices, values = sparse.where((scale > 0)[sparse.columns])
    values, feature_indices = values * scale[feature_indices], np.searchsorted(
        columns, feature_indices
    )

    def compute_logits(params: np.ndarray) -> np.ndarray:
        sparse_logits = np.bincount(rows, values * params[feature_indices], len(labels))
        return sparse_logits + dense @ params[len(columns) :]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = compute_logits(params)
        errors = (sigmoid(logits) - labels) * training
        loss = (np.logaddexp(0, logits) - logits * labels) @ training
        gradient = np.r_[
            np.bincount(feature_indices, values * errors[rows], len(columns)),
            errors @ dense,
        ]
        return loss + _L2_PENALTY * params @ params / 2, gradient + _L2_PENALTY * params

    best_params = _minimize_lbfgs(
        loss_and_gradient, np.zeros(len(columns) + dense.shape[1])
    )
    model = LinearModel(
        columns,
        best_params[: len(columns)] * scale[columns],
        best_params[len(columns) :],
    )
    return model, sigmoid(compute_logits(best_params))


def _log_likelihood_ratios(
    sparse: SparseRows, positive_mask: np.ndarray, negative_mask: np.ndarray
) -> np.ndarray:
    """Return each column's positive-to-negative log-likelihood ratio, or zero if it is not selected."""
    num_columns = sparse.columns.max(initial=0) + 1
    pos_counts, neg_counts = (
        np.bincount(sparse.columns[mask[sparse.rows]], minlength=num_columns).astype(
            np.float32
        )
        for mask in (positive_mask, negative_mask)
    )
    num_pos = max(int(positive_mask.sum()), 1)
    num_neg = max(int(negative_mask.sum()), 1)
    pooled_rate = (pos_counts + neg_counts) / (num_pos + num_neg)
    rate_diff = pos_counts / num_pos - neg_counts / num_neg
    is_significant = rate_diff**2 > _MIN_CHI_SQUARED * pooled_rate * (
        1 - pooled_rate
    ) * (1 / num_pos + 1 / num_neg)
    ratio = (pos_counts / num_pos + 1 / num_neg) / ((neg_counts + 1) / num_neg)
    return np.where(is_significant & (pos_counts > 1) & (ratio > 4), np.log(ratio), 0)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strongly convex function using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
