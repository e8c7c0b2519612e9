"""Tests that disk usage during training does not grow with the number of trees."""

from pathlib import Path
from urllib.parse import urlsplit

from pyspark.ml import Estimator

from panelrisk.models import boosting
from panelrisk.models.boosting import BoostedClassifier, EnsembleParams
from panelrisk.models.encoding import TreeEncoder
from panelrisk.models.forest import ForestClassifier
from panelrisk.runtime import RollingTable, materialize, get_checkpoint_dir
from panelrisk.settings import TrainingConfig
from tests.test_stopping import create_synthetic_loan_months


def list_checkpoint_dirs(spark) -> set[Path]:
    get_checkpoint_dir(spark)
    return set(Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def test_rolling_table_deletes_only_its_own_checkpoints(spark):
    input_df = materialize(spark.range(3))
    dirs_before = list_checkpoint_dirs(spark)
    with RollingTable(input_df) as table:
        for _ in range(3):
            table.store(table.rows.selectExpr("id + 1 AS id"))
            assert len(list_checkpoint_dirs(spark) - dirs_before) == 1
        assert sorted(table.rows.collect()) == [(3,), (4,), (5,)]
    assert list_checkpoint_dirs(spark) <= dirs_before and input_df.count() == 3


def test_boosting_does_not_accumulate_checkpoints(spark, monkeypatch):
    original_advance = boosting._advance
    snapshots = []

    def spy_advance(*args):
        result = original_advance(*args)
        snapshots.append(list_checkpoint_dirs(spark))
        return result

    monkeypatch.setattr(boosting, "_advance", spy_advance)
    train_df = create_synthetic_loan_months(
        spark, 40, 8, interest_rate="double(month)", label="int(month > 3)"
    )
    params = EnsembleParams(4, 0.1, min_leaf_rows=1, patience=None, seed=0, depth=1)
    model = BoostedClassifier.fit(
        train_df, TreeEncoder.fit(train_df), TrainingConfig(trees_at_once=1), params
    )
    assert model.n_trees == 4
    assert [
        len(dirs - snapshots[0])
        for dirs in (*snapshots[1:], list_checkpoint_dirs(spark))
    ] == [1, 1, 0]


def test_forests_do_not_cache_node_ids(spark, monkeypatch):
    original_fit, cache_flags = Estimator.fit, []

    def spy_fit(estimator, df):
        cache_flags.append(estimator.getCacheNodeIds())
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    train_df = create_synthetic_loan_months(
        spark, 10, 8, label="int(month > 3)", kind="string(month % 3)"
    )
    encoder = TreeEncoder.fit(train_df)
    config = TrainingConfig(max_forest_trees=2)
    ForestClassifier.fit(train_df, "kind", encoder, config)
    BoostedClassifier.fit(
        train_df, encoder, config, EnsembleParams(1, 0.1, 1, patience=None, seed=0)
    )
    assert cache_flags == [False, False]
