"""Queries that evaluate logged scores against the panel's labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import PROBABILITY_COLUMNS, DEFAULT_12M, KEY_COLUMNS
from panelrisk.functions.numeric import round_for_ranking
from panelrisk.models.calibration import calibrate_per_model
from panelrisk.operators import metrics, splits
from panelrisk.operators.metrics import MODEL_KEY
from panelrisk.plans.book import LoanBook
from panelrisk.runtime import run_concurrently, materialize

METRIC_SEGMENTS = ["servicer_name", "credit_score_band", "trust_band"]


def binary_model_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact ranking, precision and calibration metrics per logged model and target."""
    return metrics.binary_metrics(
        _load_scores(LoanBook(spark, input_dir)), MODEL_KEY
    ).drop("mean_score")


def threshold_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute full ROC and precision-recall curves per logged model for threshold selection."""
    return metrics.threshold_curve(_load_scores(LoanBook(spark, input_dir)), MODEL_KEY)


def roc_auc_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each logged model's monthly ROC AUC using sketches."""
    scores = _load_scores(LoanBook(spark, input_dir))
    return metrics.approximate_auc(scores, [*MODEL_KEY, "reporting_month"])


def model_metrics_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the logged default-risk models by servicer, credit band and trust band."""
    book = LoanBook(spark, input_dir)
    score_log = book.logged_with_trust()
    scores = metrics.logged_scores(
        score_log, book.calendar, [DEFAULT_12M], keep=METRIC_SEGMENTS
    )
    group_columns = ["model", "segment", "segment_value"]
    by_segment = scores.unpivot(
        ["model", "score", "label"], METRIC_SEGMENTS, *group_columns[1:]
    )
    segment_metrics = metrics.ranking_metrics(
        by_segment.filter("segment_value IS NOT NULL"), group_columns
    )
    return segment_metrics.select(
        *group_columns, "n", "base_rate", "mean_score", "brier", "roc_auc"
    )


def isotonic_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calibrate logged scores with isotonic regression fitted only on each model's early months."""
    calibrated = _calibrate_scores(
        materialize(_load_scores(LoanBook(spark, input_dir)))
    )
    return calibrated.select(
        *MODEL_KEY, *KEY_COLUMNS, "fold", "label", "score", "calibrated"
    )


def champion_selection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each target's champion model and report its raw and calibrated Brier scores."""
    scores = materialize(_load_scores(LoanBook(spark, input_dir)))
    champions, gains = run_concurrently(
        lambda: metrics.choose_champions(metrics.ranking_metrics(scores, MODEL_KEY)),
        lambda: metrics.calibration_gain(_calibrate_scores(scores), MODEL_KEY),
    )
    gains = gains.withColumnRenamed("model", "champion")
    return (
        champions.join(gains, ["target", "champion"], "left")
        .fillna(0, ["n_holdout"])
        .select(*champions.columns, "n_holdout", "brier_raw", "brier_calibrated")
    )


def reliability_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare calibrated probabilities with observed rates by decile on the holdout months."""
    return metrics.reliability_curve(
        _load_calibrated_holdout(LoanBook(spark, input_dir)), "calibrated", MODEL_KEY
    )


def calibrated_model_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute `binary_model_metrics` for the calibrated scores on the holdout months."""
    holdout = _load_calibrated_holdout(LoanBook(spark, input_dir))
    calibrated = holdout.withColumn("score", round_for_ranking(F.col("calibrated")))
    return metrics.binary_metrics(calibrated, MODEL_KEY)


def _load_scores(book: LoanBook) -> DataFrame:
    return metrics.logged_scores(book.logged(), book.calendar)


def _calibrate_scores(scores: DataFrame) -> DataFrame:
    return calibrate_per_model(
        splits.with_calibration_folds(scores, MODEL_KEY), MODEL_KEY
    )


def _load_calibrated_holdout(book: LoanBook) -> DataFrame:
    return _calibrate_scores(materialize(_load_scores(book))).filter("fold = 'holdout'")
