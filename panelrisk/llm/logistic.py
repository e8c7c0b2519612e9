"""The logistic function and score calibration by Platt scaling."""

import numpy as np

_NEWTON_STEPS = 50
_L2_PENALTY = (
    0.01  # keeps the coefficients finite when the scores perfectly separate the labels
)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept mapping `scores` to log-odds of `labels`, weighted by `counts`."""
    design = np.c_[scores, np.ones(len(scores))]
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (counts * (labels - probs)) - _L2_PENALTY * coefs
        hessian = design.T * (
            counts * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])
