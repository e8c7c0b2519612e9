"""Tests for early stopping in boosting and the job that publishes the loss curves."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from panelrisk.models import boosting
from panelrisk.models.boosting import BoostedClassifier, EnsembleParams, find_best_round
from panelrisk.models.encoding import VECTOR, TreeEncoder
from panelrisk.operators.features import FEATURES, TEXT_FEATURES
from panelrisk.settings import TrainingConfig
from panelrisk.sources.outputs import OutputFolder
from tests.test_skew import get_executed_plan


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return OutputFolder(spark, tmp_path_factory.mktemp("stopping"))


def create_synthetic_loan_months(
    spark, n_loans: int, n_months: int, **expressions: str
):
    """Build loan-months with constant features, except for SQL `expressions`, which may use `month`."""
    constants = {name: "'same'" if name in TEXT_FEATURES else "0D" for name in FEATURES}
    df = spark.range(n_loans * n_months).selectExpr(
        f"string(id div {n_months}) AS loan_id", f"id % {n_months} AS month"
    )
    columns = (
        f"{value} AS {name}" for name, value in (constants | expressions).items()
    )
    return df.selectExpr("loan_id", "string(month) AS reporting_month", *columns)


def test_first_minimum_loss_determines_best_and_last_round():
    params = EnsembleParams(
        max_rounds=8, learning_rate=0.1, min_leaf_rows=1, patience=3, seed=0
    )
    assert find_best_round([3, 2, 2, 5]) == 2 and params.last_round([3, 2, 2, 5]) == 5
    assert params.last_round([3, 2, 2, 5, 1, 0]) == 8
    assert replace(params, patience=None).last_round([]) == 8


def test_training_continues_past_plateau_shorter_than_patience(spark, monkeypatch):
    original_advance, plateau_losses = boosting._advance, iter([1.0] * 4)

    def advance_with_plateau(*args):
        df, losses = original_advance(*args)
        return df, [next(plateau_losses, loss) for loss in losses]

    monkeypatch.setattr(boosting, "_advance", advance_with_plateau)
    train_df = create_synthetic_loan_months(
        spark, 40, 8, interest_rate="double(month)", label="int(month > 3)"
    )
    encoder = TreeEncoder.fit(train_df)
    params = EnsembleParams(12, 0.1, min_leaf_rows=1, patience=5, seed=0)
    full_model = BoostedClassifier.fit(train_df, encoder, TrainingConfig(), params)
    assert full_model.stop_losses[:4] == [1.0] * 4 and full_model.n_trees == 12

    plateau_losses = iter([1.0] * 4)
    early_stopped_model = BoostedClassifier.fit(
        train_df, encoder, TrainingConfig(), replace(params, patience=3)
    )
    assert (
        early_stopped_model.stop_losses == [1.0] * 4
        and early_stopped_model.n_trees == 1
    )


@pytest.mark.parametrize(
    "deep, shallow, tried, kept",
    [
        ([4, 3, 2, 1], [0, 0, 0, 0], [5], 5),
        ([2, 3, 4, 5], [2, 1, 2, 3], [5, 1], 1),
        ([2, 3, 4, 5], [3, 2, 3, 4], [5, 1], 5),
    ],
    ids=["deep trees learn", "shallow ones do better", "shallow ones do no better"],
)
def test_shallow_trees_are_tried_when_deep_trees_overfit_immediately(
    spark, monkeypatch, deep, shallow, tried, kept
):
    losses_by_depth = {5: deep, 1: shallow}
    depths = []

    def fake_advance(df, forest, learning_rate):
        depths.append(forest.getMaxDepth())
        return df, losses_by_depth[depths[-1]]

    monkeypatch.setattr(boosting, "_advance", fake_advance)
    train_df = create_synthetic_loan_months(
        spark, 40, 8, interest_rate="double(month)", label="int(month IN (2, 5))"
    )
    params = EnsembleParams(
        4, 0.1, 1, patience=4, seed=0, shallow_depth=1, column_share=1.0
    )
    model = BoostedClassifier.fit(
        train_df, TreeEncoder.fit(train_df), TrainingConfig(), params
    )
    assert (depths, model.stop_losses) == (tried, losses_by_depth[kept])
    assert model.n_trees == find_best_round(losses_by_depth[kept])
    assert all((tree.depth == 1) == (kept == 1) for tree in model.fitted.trees)


def test_per_tree_loss_avoids_interpreted_lambda_functions(spark, monkeypatch):
    original_store = boosting.RollingTable.store
    plans = []

    def spy_store(table, df):
        plans.append(get_executed_plan(df))
        original_store(table, df)

    monkeypatch.setattr(boosting.RollingTable, "store", spy_store)
    train_df = create_synthetic_loan_months(
        spark, 40, 8, interest_rate="double(month)", label="int(month > 3)"
    )
    params = EnsembleParams(5, 0.1, min_leaf_rows=1, patience=5, seed=0, depth=2)
    model = BoostedClassifier.fit(
        train_df, TreeEncoder.fit(train_df), TrainingConfig(trees_at_once=3), params
    )
    assert len(plans) == 2 and not any("lambdafunction" in plan for plan in plans)
    holdout_df = model.score(
        train_df.filter(
            boosting._holdout_random_key() < boosting.EARLY_STOPPING_FRACTION
        ),
        "p",
    )
    (loss,) = holdout_df.selectExpr("avg(-ln(abs(1 - label - p)))").first()
    assert min(model.stop_losses) == pytest.approx(loss, rel=1e-12)


def test_error_based_sampling_preserves_hard_examples_and_weighted_sums(spark):
    train_df = spark.range(200_000).selectExpr(
        f"id AS {VECTOR}", "int(id % 20 = 0) AS label", "-2D - id % 7 AS margin"
    )
    params = EnsembleParams(1, 0.1, min_leaf_rows=1, patience=None, seed=0)
    sampling_params = replace(params, easy_share=0.1)

    def compute_totals(df, params):
        easy_aggs = ("count(*)", "sum(weight)", "sum(weight * label)")
        agg_exprs = (
            "count_if(label > 0)",
            *(f"{agg} FILTER (WHERE label < 0)" for agg in easy_aggs),
        )
        return boosting.newton_steps(df, params, 0).selectExpr(*agg_exprs).first()

    full = compute_totals(train_df, params)
    sampled = compute_totals(train_df, sampling_params)
    assert (
        full[:2] == (10_000, 190_000) and sampled[0] == 10_000 and sampled[1] < 38_000
    )
    assert sampled[2:] == pytest.approx(full[2:], rel=0.02)
    assert (
        compute_totals(train_df.filter("id = 6"), replace(params, easy_share=1e-9))[1]
        == 1
    )


@pytest.mark.parametrize("n_loans, n_stop", [(1, 0), (2, 8)])
def test_tiny_dataset_holds_out_one_loan_when_possible(spark, n_loans, n_stop):
    train_df = create_synthetic_loan_months(spark, n_loans, 8, label="int(month > 5)")
    model = BoostedClassifier.fit(
        train_df,
        TreeEncoder.fit(train_df),
        TrainingConfig(),
        EnsembleParams(3, 0.1, 1, 5, 0),
    )
    assert (model.n_stop, bool(model.n_trees)) == (n_stop, bool(n_stop))
    explanation = model.explain(model.score(train_df, "p")).first()
    assert 1 / (1 + np.exp(-explanation.base_margin)) == pytest.approx(explanation.p)
    assert explanation.contributions == [0] * len(FEATURES)
