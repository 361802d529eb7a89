"""Train a linear SVM on a sample of sparse vectors and calibrate its margins into probabilities."""

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def fit_hinge(
    rows: Sequence[SparseVector],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus `cost` times the hinge loss.

    Rows are (indices, values) pairs and labels are +1 or -1. Uses dual coordinate descent
    (Hsieh et al., ICML 2008): each step solves for one row's dual variable and updates the weights
    to match. Training stops when no projected gradient exceeds `tolerance`, or after `max_passes`.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for row_idx in rng.permutation(len(rows)).tolist():
            (indices, values), label = rows[row_idx], float(labels[row_idx])
            gradient = label * (float(weights[indices] @ values) + bias) - 1
            new_alpha = min(
                max(alphas[row_idx] - gradient / hessian_diag[row_idx], 0.0), cost
            )
            if step := (new_alpha - alphas[row_idx]) * label:
                weights[indices] += step * values
                bias += step
                alphas[row_idx] = new_alpha
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to probabilities, using Platt scaling with smoothed targets."""
    n_positive = (labels > 0).sum()
    n_negative = (labels < 0).sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return float((np.logaddexp(0, logits) - targets * logits).sum())

    params = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design @ params)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-7:
            break
    return float(params[0]), float(params[1])
