"""Test multiclass random forests on a pre-binned training set."""

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from panelrisk.models import forest
from panelrisk.models.categories import loan_fold
from panelrisk.models.encoding import TreeEncoder
from panelrisk.models.forest import ForestClassifier
from panelrisk.models.histograms import TreeBuilder
from panelrisk.operators.features import FEATURES, TEXT_FEATURES
from panelrisk.settings import TrainingConfig
from tests.test_stopping import create_synthetic_loan_months

CLASS_EXPR = "IF(month < 4, 'a', IF(pmod(xxhash64(loan_id, month), 4) = 0, 'b', 'c'))"
# Every numeric feature separates class 'a' from the rest, so any feature subset yields that split.
PREDICTIVE_FEATURES = {
    name: "double(month div 4)" for name in FEATURES if name not in TEXT_FEATURES
}


def test_large_training_set_is_binned_once_and_forest_reloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("the rows were binned again")
    )
    df = create_synthetic_loan_months(
        spark, 25_000, 8, kind=CLASS_EXPR, **PREDICTIVE_FEATURES
    )
    ForestClassifier.fit(df, "kind", TreeEncoder.fit(df), TrainingConfig()).save(
        spark, str(tmp_path)
    )
    loaded = ForestClassifier.load(spark, str(tmp_path))
    probabilities = dict(
        loaded.predict(df.limit(8), "named").select("named", "chances").collect()
    )
    assert loaded.fitted.getNumTrees == 8 and probabilities["a"] == {
        "a": 1,
        "b": 0,
        "c": 0,
    }
    assert probabilities["c"] == pytest.approx(
        {"a": 0, "b": 0.25, "c": 0.75}, abs=0.005
    )


def test_forest_grows_incrementally_and_tree_variance_matches_spark(spark, monkeypatch):
    grow = TreeBuilder.grow
    over_loss = forest._over_loss
    grown_tree_ids = []
    variances = []

    def spy_grow(builder, blocks, tree_ids):
        grown_tree_ids.extend(tree_ids)
        return grow(builder, blocks, tree_ids)

    def spy_over_loss(*args):
        variances.append(over_loss(*args))
        return variances[-1]

    monkeypatch.setattr(TreeBuilder, "grow", spy_grow)
    monkeypatch.setattr(forest, "_over_loss", spy_over_loss)
    df = create_synthetic_loan_months(
        spark, 20, 8, kind=CLASS_EXPR, **PREDICTIVE_FEATURES
    )

    def fit(tolerance: float) -> ForestClassifier:
        config = TrainingConfig(
            max_forest_trees=10, forest_tolerance=tolerance, bin_once_from_rows=0
        )
        return ForestClassifier.fit(df, "kind", TreeEncoder.fit(df), config)

    assert fit(1e-9).fitted.getNumTrees == 10 and grown_tree_ids == list(range(10))
    initial_model = fit(1.0)
    labelled_df = df.withColumn("label", F.expr("ascii(kind) - ascii('a')"))
    expected = forest._relative_tree_variance(
        initial_model.fitted, initial_model.encoder.encode(labelled_df, loan_fold())
    )
    assert expected > 0 and variances[0] == pytest.approx(expected)
