"""Tests for training data partitioning."""

import pytest

from panelrisk.models import encoding
from panelrisk.models.encoding import TreeEncoder, repartition_for_training
from panelrisk.models.forest import fit_next_state
from panelrisk.settings import TrainingConfig
from tests.test_skew import get_executed_plan
from tests.test_stopping import create_synthetic_loan_months


@pytest.mark.parametrize(
    "n_rows, rows_per_partition, n_partitions",
    [
        (130_000, 50_000, 3),
        (130_000, 16_667, 8),
        (1_300_000, 16_667, 12),
        (13_000_000, 16_667, 36),
        (78_000_000, 50_000, 204),
    ],
)
def test_partition_size_grows_before_partition_count(
    spark, n_rows, rows_per_partition, n_partitions
):
    df = spark.range(10).selectExpr(
        "string(id) AS loan_id", "'2024-01' AS reporting_month"
    )
    config = TrainingConfig(rows_per_partition=rows_per_partition)
    assert (
        repartition_for_training(df, n_rows, config).rdd.getNumPartitions()
        == n_partitions
    )


def test_training_rows_are_shuffled_once(spark, monkeypatch):
    original_materialize = encoding.materialize
    plans = []

    def spy_materialize(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(encoding, "materialize", spy_materialize)
    train_df = create_synthetic_loan_months(
        spark, 10, 8, next_state="IF(month > 3, 'DPD30', 'CURRENT')"
    )
    fit_next_state(
        train_df,
        TreeEncoder.fit(train_df),
        TrainingConfig(max_forest_trees=1, rows_per_partition=40),
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
