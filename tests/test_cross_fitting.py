"""Test conformal margins from out-of-fold calibration by loan, using synthetic scores."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from panelrisk.models.calibration import cross_calibrate
from panelrisk.settings import IntervalConfig
from tests import brute_force


def make_synthetic_scores(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate calibration-fold rows where the probability of label 1 equals the `raw` score."""
    raw, draws = np.random.default_rng(seed).random((2, n_rows))
    columns = {
        "loan_id": [f"LN{n}" for n in range(n_rows)],
        "raw": raw,
        "label": 1 * (draws < raw),
    }
    return pd.DataFrame(columns).assign(fold="calibrate", trust_score=1.0)


def buckets(df: pd.DataFrame) -> pd.Series:
    return df.loan_id.map(
        lambda loan_id: int(hashlib.md5(loan_id.encode()).hexdigest()[:8], 16) % 100
    )


def test_each_loan_is_calibrated_out_of_fold(spark):
    holdout = make_synthetic_scores(10, seed=1).assign(fold="holdout")
    df = pd.concat([make_synthetic_scores(90, seed=0), holdout])
    scored_df = spark.createDataFrame(df).selectExpr("*", "raw AS score")
    actual = cross_calibrate(scored_df, n_folds=3).toPandas()
    folds = buckets(actual) % 3
    assert len(actual) == 90
    for fold in range(3):
        test_df = actual[folds == fold]
        train_df = actual[folds != fold]
        expected = brute_force.isotonic(train_df.score, train_df.label, test_df.score)
        assert list(test_df.calibrated) == pytest.approx(list(expected))


def reference_margins(df: pd.DataFrame) -> list[float]:
    """Return the margin `q` computed in-sample and with five-fold cross-fitting."""
    in_sample_residuals = df.label - brute_force.isotonic(df.raw, df.label, df.raw)
    oof_errors = []
    for _, test_df in df.groupby(buckets(df) % 5):
        train_df = df.drop(test_df.index)
        oof_errors += list(
            abs(
                test_df.label
                - brute_force.isotonic(train_df.raw, train_df.label, test_df.raw)
            )
        )
    return [
        np.quantile(abs(in_sample_residuals), 0.9),
        sorted(oof_errors)[math.ceil(0.9 * (len(df) + 1)) - 1],
    ]


def test_cross_fitting_restores_coverage_on_small_calibration_set():
    holdout = make_synthetic_scores(5000, seed=0)
    coverages = []
    for seed in range(1, 300):
        df = make_synthetic_scores(30, seed)
        errors = abs(
            holdout.label - brute_force.isotonic(df.raw, df.label, holdout.raw)
        )
        coverages.append([(errors <= q + 1e-9).mean() for q in reference_margins(df)])
    in_sample, cross_fitted = np.mean(coverages, axis=0)
    assert in_sample < 0.87 and 0.88 < cross_fitted < 0.97


def test_rejects_single_cross_fit_fold():
    with pytest.raises(ValueError, match="folds"):
        IntervalConfig(cross_fit_folds=1)
