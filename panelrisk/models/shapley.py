"""Exact, vectorised Shapley values for tree ensembles (Lundberg, Erion and Lee, 2018).

Each leaf contributes `value * prod(f_j)` to the value of a feature coalition. For a feature j on
the leaf's path that is in the coalition, f_j is 1 if the record satisfies its splits and 0 if not.
For a feature outside the coalition, f_j is the fraction of training rows that satisfied them. The
Shapley value of this product is the integral of a polynomial, which Gauss-Legendre quadrature
computes exactly. It depends only on which features' splits the record satisfies, so it is computed
once per match pattern and then looked up.
"""

import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """A split rule: go left if at most `threshold`, in `categories`, or null with `null_left`."""

    feature: str
    threshold: float
    categories: tuple[str, ...] | None
    null_left: bool


class PathStep(NamedTuple):
    """The direction taken at a split, and the fraction of the node's training rows that took it."""

    split: Split
    left: bool
    share: float


class Path(NamedTuple):
    """A root-to-leaf decision path and its leaf value."""

    steps: tuple[PathStep, ...]
    value: float

    @property
    def share(self) -> float:
        """The fraction of all training rows that reached the leaf."""
        return math.prod(step.share for step in self.steps)


def shapley_values(
    paths: Sequence[Path], features: Sequence[str], source_features: dict[str, str]
) -> Column:
    """Return an array column with the contribution of each of `features` to the row's log-odds.

    Splits on a derived expression are attributed to the feature it maps to in `source_features`.
    """
    inputs = sorted({step.split.feature for path in paths for step in path.steps})
    if not inputs:
        return F.array_repeat(F.lit(0.0), len(features))

    @F.arrow_udf("array<double>")
    def contributions(*columns: pa.Array) -> pa.Array:
        values = _compute_contributions(
            paths, dict(zip(inputs, columns)), features, source_features
        )
        offsets = np.arange(0, values.size + 1, len(features), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    # Mark as nondeterministic so the optimiser does not duplicate the UDF in inferred filters.
    return contributions.asNondeterministic()(*map(F.expr, inputs))


def _compute_contributions(
    paths: Sequence[Path],
    columns: dict[str, pa.Array],
    features: Sequence[str],
    source_features: dict[str, str],
) -> np.ndarray:
    n_rows = len(next(iter(columns.values())))
    totals = {feature: np.zeros(n_rows) for feature in features}
    goes_left = cache(lambda split: _goes_left(split, columns[split.feature]))
    quadrature = cache(np.polynomial.legendre.leggauss)
    for path in (path for path in paths if path.steps):
        match_masks, fractions = {}, {}
        for split, left, fraction in path.steps:
            source = source_features.get(split.feature, split.feature)
            match_masks[source] = match_masks.get(source, True) & (
                goes_left(split) == left
            )
            fractions[source] = fractions.get(source, 1.0) * fraction
        patterns, pattern_indices = _encode_patterns(list(match_masks.values()))
        nodes, weights = quadrature((len(fractions) + 1) // 2)
        lookup = _product_shapley(
            patterns, np.array(list(fractions.values())), nodes, weights
        )
        for feature, pattern_values in zip(match_masks, path.value * lookup.T):
            totals[feature] += pattern_values.take(pattern_indices)
    return np.column_stack(list(totals.values()))


def _goes_left(split: Split, values: pa.Array) -> np.ndarray:
    if split.categories is None:
        condition = pc.less_equal(
            values.cast(pa.float64(), safe=False), split.threshold
        )
    else:
        condition = pc.is_in(values, pa.array(split.categories, values.type))
    return pc.if_else(values.is_null(), split.null_left, condition).to_numpy(
        zero_copy_only=False
    )


def _encode_patterns(match_masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return all match patterns (or one per row, if that is fewer) and each row's pattern index."""
    depth = len(match_masks)
    n_rows = len(match_masks[0])
    if 2**depth > n_rows:
        return np.column_stack(match_masks), np.arange(n_rows)
    pattern_indices = np.zeros(n_rows, np.intp)
    for mask in reversed(match_masks):
        pattern_indices += pattern_indices
        pattern_indices += mask
    return np.arange(2**depth)[:, None] >> np.arange(depth) & 1, pattern_indices


def _product_shapley(
    patterns: np.ndarray,
    cover_fractions: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley value of each factor in a path's product, for each match pattern."""
    delta = patterns - cover_fractions
    factors = cover_fractions + delta * (nodes[:, None, None] + 1) / 2
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    return delta * np.tensordot(weights / 2, leave_one_out_products, axes=1)
