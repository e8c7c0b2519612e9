"""Brute-force reference implementations used to verify the distributed statistics."""

import numpy as np


def auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((signs.mean() + 1) / 2)


def isotonic(scores, labels, query_scores) -> np.ndarray:
    """Fit least-squares isotonic regression with the max-min formula and predict at `query_scores`."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_counts = np.r_[0, np.bincount(knot_indices).cumsum()]
    cum_labels = np.r_[0, np.bincount(knot_indices, labels).cumsum()]
    rates = [
        max(
            min(
                (cum_labels[k + 1 :] - cum_labels[i])
                / (cum_counts[k + 1 :] - cum_counts[i])
            )
            for i in range(k + 1)
        )
        for k in range(len(knots))
    ]
    return np.interp(query_scores, knots, rates)


def balanced_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression with Newton's method.

    Returns the intercept followed by the coefficients.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weights * (probabilities - labels)) + penalty @ beta
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities)) @ design
            + penalty
        )
        beta -= np.linalg.solve(hessian, gradient)
    return beta


def isolation_scores(train: np.ndarray, points: np.ndarray, n_trees: int) -> np.ndarray:
    """Compute isolation forest anomaly scores, growing each tree recursively on 256 rows of `train`."""
    rng = np.random.default_rng(0)

    def average_path_length(n: int) -> float:
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n

    def compute_path_lengths(
        sample: np.ndarray, queries: np.ndarray, depth: int
    ) -> np.ndarray:
        lengths = np.full(len(queries), depth + average_path_length(len(sample)))
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth < 8 and len(splittable_columns):
            column = rng.choice(splittable_columns)
            threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
            for op in (np.less_equal, np.greater):
                mask = op(queries[:, column], threshold)
                lengths[mask] = compute_path_lengths(
                    sample[op(sample[:, column], threshold)], queries[mask], depth + 1
                )
        return lengths

    path_lengths = [
        compute_path_lengths(rng.choice(train, 256, replace=False), points, 0)
        for _ in range(n_trees)
    ]
    return 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(256))
