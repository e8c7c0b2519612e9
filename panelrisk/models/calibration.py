"""Isotonic calibration: a non-decreasing mapping from raw score to observed rate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.hashing import percent_bucket
from panelrisk.functions.literals import text
from panelrisk.runtime import collect_bounded, map_concurrently, materialize

MAX_MODELS = 100


@dataclass(frozen=True)
class Calibrator:
    """An isotonic calibrator that interpolates linearly within the fitted range and clips outside."""

    fitted: IsotonicRegressionModel

    @classmethod
    def fit(cls, df: DataFrame) -> "Calibrator":
        """Fit a least-squares isotonic regression of `label` on `score`."""
        return _fit_aggregated(_aggregate_by_score(df))

    def apply(self, df: DataFrame, output: str, score: str = "score") -> DataFrame:
        """Add the calibrated value of the column `score` as `output`, which may overwrite it."""
        calibrated_df = self.fitted.transform(df.withColumn("_raw", F.expr(score)))
        rate = F.expr("least(greatest(_rate, 0D), 1D)")
        return calibrated_df.withColumn(output, rate).drop("_raw", "_rate")


def calibrate_per_model(scored_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a `calibrated` column, fitting each model's calibrator on its calibration `fold` only.

    The string columns `key_cols` identify each row's model. Models without calibration rows are
    dropped. `scored_df` is scanned twice, regardless of the number of models.
    """
    aggregated_df = materialize(
        _aggregate_by_score(scored_df.filter("fold = 'calibrate'"), key_cols)
    )
    keys = collect_bounded(
        aggregated_df.select(key_cols).distinct(), MAX_MODELS, "the list of models"
    )
    predicates = [
        " AND ".join(f"{c} = {text(key[c])}" for c in key_cols) for key in sorted(keys)
    ]
    calibrators = map_concurrently(
        lambda predicate: _fit_aggregated(aggregated_df.filter(predicate)), predicates
    )

    df, rate_expr = scored_df, "double(NULL)"
    for i, (predicate, calibrator) in enumerate(zip(predicates, calibrators)):
        df = calibrator.apply(df, f"_rate_{i}")
        rate_expr = f"IF({predicate}, _rate_{i}, {rate_expr})"
    calibrated_df = df.filter(" OR ".join(predicates) or "false")
    return calibrated_df.selectExpr(*scored_df.columns, f"{rate_expr} AS calibrated")


def cross_calibrate(scored_df: DataFrame, n_folds: int) -> DataFrame:
    """Return the calibration rows with out-of-fold `calibrated` scores, using folds grouped by loan.

    If a single fold contains every loan, its rows are dropped.
    """
    df = scored_df.filter("fold = 'calibrate'")
    df = df.withColumn("_own", percent_bucket("loan_id") % n_folds)
    fold_ids = F.explode(F.lit([str(i) for i in range(n_folds)]))
    fold_role = F.expr("IF(string(_own) = _left_out, 'unseen', 'calibrate')")
    exploded_df = df.withColumn("_left_out", fold_ids).withColumn("fold", fold_role)
    calibrated_df = calibrate_per_model(exploded_df, ["_left_out"])
    out_of_fold_df = calibrated_df.filter("fold = 'unseen'").drop("_own", "_left_out")
    return out_of_fold_df.withColumn("fold", F.lit("calibrate"))


def _aggregate_by_score(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one weighted row per group and score.

    This avoids skew: Spark ML sends equal scores to one task, and a tree can assign the same score
    to much of the portfolio.
    """
    by_score = df.groupBy(*group_cols, F.expr("score AS _raw"))
    return by_score.agg(F.expr("avg(label) AS label"), F.expr("count(*) AS n"))


def _fit_aggregated(aggregated_df: DataFrame) -> Calibrator:
    estimator = IsotonicRegression(
        featuresCol="_raw", weightCol="n", predictionCol="_rate"
    )
    return Calibrator(estimator.fit(aggregated_df))
