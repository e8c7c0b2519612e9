"""Tests that model fitting avoids unnecessary computation on the training data."""

import numpy as np
import pytest

from panelrisk.models import boosting
from panelrisk.models.boosting import BoostedClassifier, EnsembleParams
from panelrisk.models.encoding import TreeEncoder
from panelrisk.settings import TrainingConfig
from tests.test_skew import get_executed_plan
from tests.test_stopping import create_synthetic_loan_months


def test_fit_without_early_stopping_updates_margins_and_skips_loss(spark, monkeypatch):
    original_store = boosting.RollingTable.store
    plans = []
    margins = []

    def spy_store(table, df):
        plans.append(get_executed_plan(df))
        original_store(table, df)
        margins.extend(
            table.rows.select(boosting.VECTOR, "margin").distinct().collect()
        )

    monkeypatch.setattr(boosting.RollingTable, "store", spy_store)
    train_df = create_synthetic_loan_months(
        spark, 40, 2, interest_rate="double(month)", label="int(month)"
    )
    params = EnsembleParams(
        3, 0.1, min_leaf_rows=1, patience=None, seed=0, depth=1, column_share=1.0
    )
    model = BoostedClassifier.fit(
        train_df, TreeEncoder.fit(train_df), TrainingConfig(trees_at_once=2), params
    )
    assert len(plans) == 1 and "CollectMetrics" not in plans[0]
    assert (model.n_trees, model.stop_losses, len(margins)) == (3, [], 2)
    for vector, margin in margins:
        margin_delta = 0.1 * sum(
            tree.predict(vector) for tree in model.fitted.trees[:2]
        )
        base_margin = np.log(model.base_rate / (1 - model.base_rate))
        assert margin_delta != 0 and margin == pytest.approx(
            base_margin + margin_delta, rel=1e-12
        )
