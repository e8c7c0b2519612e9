"""Queries for saved-model scoring and explanations, and prediction intervals for logged scores."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.domain import DEFAULT_12M, KEY_COLUMNS, PREPAY_12M, TARGETS
from panelrisk.models.calibration import calibrate_per_model
from panelrisk.models.linear import LinearModel
from panelrisk.operators import metrics, splits
from panelrisk.operators.records import get_latest_records
from panelrisk.plans.book import LoanBook
from panelrisk.plans.saved_models import get_risk_model
from panelrisk.runtime import run_concurrently, map_concurrently, materialize
from panelrisk.settings import IntervalConfig
from panelrisk.sources.outputs import OutputFolder


def stored_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every loan-month with the saved tree and linear models, without retraining."""
    book = LoanBook(spark, input_dir)
    df, models = run_concurrently(
        book.features,
        lambda: map_concurrently(lambda target: get_risk_model(book, target), TARGETS),
    )
    for target, model in zip(TARGETS, models):
        df = model.score(df, target.probability)
    return df.select(*KEY_COLUMNS, *(target.probability for target in TARGETS))


def _load_default_predictions(book: LoanBook) -> DataFrame:
    score_log = book.logged_with_trust().filter("trees_default_12m IS NOT NULL")
    return materialize(
        score_log.select(
            *KEY_COLUMNS, "trees_default_12m", DEFAULT_12M.label, "trust_score"
        )
    )


def _with_folds(book: LoanBook, score_log: DataFrame) -> DataFrame:
    scores = metrics.logged_scores(
        score_log, book.calendar, [DEFAULT_12M], ["trees"], ["trust_score"]
    )
    return splits.with_calibration_folds(scores, ["model"])
