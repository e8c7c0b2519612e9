"""Test metrics, calibration and conformal margins against known values and brute force."""

import numpy as np
import pytest

from panelrisk.models.calibration import Calibrator
from panelrisk.operators import metrics
from panelrisk.plans.evaluation import queries
from panelrisk.runtime import create_small_dataframe
from tests import brute_force
from tests.compare import run_reference_sql


def create_scored_table(spark, **groups):
    rows = [
        (name, f"LN{i:05d}", "2024-01", float(score), int(label))
        for name, (scores, labels) in groups.items()
        for i, (score, label) in enumerate(zip(scores, labels))
    ]
    schema = "g string, loan_id string, reporting_month string, score double, label int"
    return create_small_dataframe(spark, rows, schema)


def test_binary_metrics_on_known_values_ties_and_single_class(spark):
    scored_df = create_scored_table(
        spark,
        known=([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1]),
        tied=([0.5] * 40, [1, 0, 0, 0] * 10),
        one_class=([0.2, 0.3], [1, 1]),
    )
    actual = {row.g: row for row in metrics.binary_metrics(scored_df, ["g"]).collect()}
    assert actual["known"][-5:] == pytest.approx((0.75, 5 / 6, 0.8, 0.5, 1.0))
    assert actual["tied"][-5:] == pytest.approx((0.5, 0.25, 0.4, 0.0, 0.25))
    assert actual["one_class"][-5:] == (None, None, None, None, 1.0)


def test_approximate_auc_is_within_error_bound_across_distributions(spark):
    rng = np.random.default_rng(0)
    labels = rng.random(20_000) < 0.03
    signal = labels + rng.normal(size=len(labels))
    groups = {
        "crammed": (0.5 + signal * 1e-12, labels),
        "tied": (signal.round(), labels),
        "tiny": ([1, 2, 2, 3, 4, 5, 6], [0, 1, 0, 0, 1, 0, 1]),
    }
    scored_df = create_scored_table(spark, **groups, one_class=([1, 2], [0, 0]))
    actual = {row.g: row for row in metrics.approximate_auc(scored_df, ["g"]).collect()}
    assert actual["one_class"][1:] == (2, 0, None)
    for name, (scores, group_labels) in groups.items():
        expected = (
            len(group_labels),
            sum(group_labels),
            brute_force.auc(group_labels, scores),
        )
        assert actual[name][1:] == pytest.approx(expected, abs=0.0025)


def test_monthly_approximate_auc_is_close_to_exact_auc(spark, medium_book):
    logged_scores = run_reference_sql("logged_scores", medium_book).to_pandas()
    logged_scores = logged_scores.groupby(["target", "model", "reporting_month"])
    actual = queries.roc_auc_approx(spark, medium_book).collect()
    assert len(actual) == logged_scores.ngroups
    for row in actual:
        group = logged_scores.get_group(row[:3])
        expected = (
            len(group),
            group.label.sum(),
            brute_force.auc(group.label, group.score),
        )
        assert row[3:] == pytest.approx(expected, abs=0.0025)


def test_calibrated_metrics_are_computed_on_holdout(spark, small_book):
    holdout = (
        run_reference_sql("isotonic_calibration", small_book)
        .to_pandas()
        .query("fold == 'holdout'")
    )
    holdout = holdout.groupby(["target", "model"])
    actual = queries.calibrated_model_metrics(spark, small_book).collect()
    assert len(actual) == holdout.ngroups
    for row in actual:
        group = holdout.get_group(row[:2])
        assert row.brier == pytest.approx(
            ((group.calibrated - group.label) ** 2).mean()
        )
        assert row.roc_auc == pytest.approx(
            brute_force.auc(group.label, group.calibrated.round(9))
        )


def test_calibration_interpolates_within_range_and_clips_outside(spark):
    calibrator = Calibrator.fit(
        create_scored_table(spark, g=([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1]))
    )
    new_scores_df = create_small_dataframe(
        spark, [(-1.0,), (0.6,), (2.0,)], "score double"
    )
    actual = calibrator.apply(new_scores_df, "p").orderBy("score").collect()
    assert [row.p for row in actual] == pytest.approx([0, 0.75, 1])


def test_calibration_matches_isotonic_regression(spark):
    rng = np.random.default_rng(1)
    scores = np.where(rng.random(1500) < 0.4, 0.3, rng.random(1500).round(2))
    labels = rng.random(1500) < scores**2
    scored_df = create_scored_table(spark, g=(scores, labels))
    actual = Calibrator.fit(scored_df).apply(scored_df, "p").toPandas()
    assert list(actual.p) == pytest.approx(
        brute_force.isotonic(scores, labels, actual.score)
    )


def test_tree_model_is_champion_unless_clearly_outperformed(spark):
    linear = [("a", "linear", 0.75), ("b", "linear", 0.73), ("c", "linear", 0.9)]
    trees = [("a", "trees", 0.72), ("b", "trees", 0.72)]
    aucs = create_small_dataframe(
        spark, linear + trees, "target string, model string, roc_auc double"
    )
    champions = dict(
        metrics.choose_champions(aucs).select("target", "champion").collect()
    )
    assert champions == {"a": "linear", "b": "trees", "c": "trees"}
