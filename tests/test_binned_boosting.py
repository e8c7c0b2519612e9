"""Test gradient boosting on a pre-binned training set."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.models import blocks, boosting, categories
from panelrisk.models.binned_boosting import NewtonSteps
from panelrisk.models.bins import MAX_BINS, Bins
from panelrisk.models.boosting import BoostedClassifier, EnsembleParams
from panelrisk.models.encoding import SLOTS, TreeEncoder
from panelrisk.models.histograms import ROOT, Router
from panelrisk.runtime import materialize
from panelrisk.settings import TrainingConfig
from tests.test_stopping import create_synthetic_loan_months

BINNED_CONFIG = TrainingConfig(trees_at_once=2, bin_once_from_rows=0)


@pytest.fixture(scope="module")
def rows(spark):
    risk_expr = (
        "month + 4 * (int(loan_id) % 3) + 6 * int((int(loan_id) + month) % 7 = 0)"
    )
    column_exprs = {
        "interest_rate": "double(month)",
        "servicer_name": "string(int(loan_id) % 3)",
        "balance_ratio": "IF((int(loan_id) + month) % 7 = 0, NULL, 1D)",
        "label": f"int(pmod(xxhash64(loan_id, month), 30) < {risk_expr})",
    }
    return materialize(create_synthetic_loan_months(spark, 300, 8, **column_exprs))


@pytest.fixture(scope="module")
def encoder(rows):
    return TreeEncoder.fit(rows)


def test_large_training_set_bypasses_spark_ml_fit(spark, monkeypatch):
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("the rows were binned again")
    )
    large_df = create_synthetic_loan_months(
        spark, 25_000, 8, interest_rate="double(month)", label="int(month > 5)"
    )
    params = EnsembleParams(
        2, 0.1, 150, patience=2, seed=0, depth=1, row_share=1.0, column_share=1.0
    )
    model = BoostedClassifier.fit(
        large_df, TreeEncoder.fit(large_df), TrainingConfig(trees_at_once=1), params
    )
    assert [tree.cover for tree in model._plain_trees(spark)] == [
        200_000 - model.n_stop
    ] * 2


def test_binned_model_matches_spark_ml_without_subsampling(rows, encoder):
    params = EnsembleParams(
        4, 0.1, 40, 4, 0, depth=3, row_share=1.0, column_share=1.0, positive_weight=2.5
    )
    binned_model = BoostedClassifier.fit(rows, encoder, BINNED_CONFIG, params)
    spark_ml_model = BoostedClassifier.fit(
        rows, encoder, TrainingConfig(trees_at_once=2), params
    )
    assert binned_model.stop_losses == pytest.approx(
        spark_ml_model.stop_losses, rel=1e-9
    )
    assert (
        spark_ml_model.score(binned_model.score(rows, "a"), "b")
        .where("abs(a - b) > 1e-9")
        .isEmpty()
    )


def test_binned_model_is_deterministic_and_reloads(
    spark, rows, encoder, tmp_path, monkeypatch
):
    params = EnsembleParams(4, 0.1, 40, patience=4, seed=0, depth=2, easy_share=0.5)
    model = BoostedClassifier.fit(rows, encoder, BINNED_CONFIG, params)
    monkeypatch.setattr(blocks, "_PARTITION_ROWS", 800)
    monkeypatch.setattr(categories, "MAX_INLINE_VALUES", 1)
    shuffled_df = rows.repartition(5).sortWithinPartitions(KEY_COLUMNS, ascending=False)
    refitted = BoostedClassifier.fit(shuffled_df, encoder, BINNED_CONFIG, params)
    assert refitted._plain_trees(spark) == model._plain_trees(spark)

    model.save(spark, str(tmp_path))
    loaded = BoostedClassifier.load(spark, str(tmp_path))
    holdout_df = rows.where(
        boosting._holdout_random_key() < boosting.EARLY_STOPPING_FRACTION
    )
    scored = loaded.explain(loaded.score(holdout_df, "p")).toPandas()
    loss = -np.log(np.abs(1 - scored.label - scored.p)).mean()
    assert (len(scored), loss) == pytest.approx(
        (model.n_stop, min(model.stop_losses)), rel=1e-12
    )
    margins = scored.base_margin + scored.contributions.map(sum)
    assert list(1 / (1 + np.exp(-margins))) == pytest.approx(list(scored.p))


def test_slot_reader_matches_sql_encoding(rows, encoder):
    state_expr = "array(NULL, '', '=', 'é', 'a', 'unseen')[int(loan_id) % 6]"
    edge_case_df = rows.withColumns(
        {"state": F.expr(state_expr), "fold": F.expr("int(reporting_month) % 6")}
    )
    fitted = encoder.for_classes(
        edge_case_df.where("int(loan_id) % 6 < 5"), F.col("label"), 2
    )
    batch = fitted.with_slots(edge_case_df, F.col("fold")).toArrow()
    assert fitted.slot_reader()(batch).tolist() == batch[SLOTS].to_pylist()


def test_byte_packed_histograms_match_per_slot_histograms():
    rng = np.random.default_rng(0)
    arities = [0, 0, 0, 16, 16, 2, 0]
    slots = rng.integers(0, [5000, 1, 4, 16, 16, 2, 900], (3000, 7)).astype(float)
    slots[::2, 6] = 450
    bins = Bins.fit(slots, arities)
    weights = rng.random(3000)
    assert bins.n_bytes == 3 and max(bins.sizes) <= MAX_BINS
    assert len(set(np.searchsorted(bins.edges[6], [440, 450, 460]))) == 3
    (histogram,) = Router(bins, bins.pack(slots)).histograms(
        [np.arange(3000)], [weights]
    )
    for values, edges, span in zip(slots.T, bins.edges, bins.spans):
        bin_indices = np.searchsorted(edges, values)
        assert list(histogram[0, span]) == list(np.bincount(bin_indices))
        assert histogram[1, span] == pytest.approx(np.bincount(bin_indices, weights))


@pytest.mark.parametrize("row_share, easy_share", [(0.8, 1.0), (0.4, 1.0), (1.0, 0.1)])
def test_histogram_sums_scale_with_row_sampling_rate(row_share, easy_share):
    row_indices = np.arange(400_000)
    labels = (row_indices % 20 == 0).astype(np.int16)
    bins = Bins.fit(labels[:, None], [2])
    hashes = np.random.default_rng(0).integers(0, 2**32, len(labels), np.uint32)
    block = blocks.Block(
        False, bins.pack(labels[:, None]), labels, hashes, -2.0 - row_indices % 7
    )

    def compute_root_sums(params: EnsembleParams) -> np.ndarray:
        return NewtonSteps(params, 0, 0.0, 2**-30).counter(bins, block)(
            0, {}, [ROOT]
        )[0, 1:]

    full_params = EnsembleParams(1, 0.1, 1, patience=None, seed=0, row_share=1.0)
    sampled_params = replace(full_params, row_share=row_share, easy_share=easy_share)
    assert compute_root_sums(sampled_params) == pytest.approx(
        row_share * compute_root_sums(full_params), rel=0.03
    )
