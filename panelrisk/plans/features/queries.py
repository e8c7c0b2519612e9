"""Queries that prepare the panel for modelling."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.domain import DEFAULT_12M, KEY_COLUMNS, TARGETS
from panelrisk.models.encoding import Scaler
from panelrisk.models.linear import LINEAR_INPUTS
from panelrisk.operators import features, lifecycle, splits
from panelrisk.plans.book import LoanBook
from panelrisk.runtime import materialize
from panelrisk.sources.outputs import OutputFolder


def snapshot_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute bounded model features from each loan-month's own record."""
    df = features.with_snapshot_features(LoanBook(spark, input_dir).first_rows())
    return df.select(*KEY_COLUMNS, *features.SNAPSHOT_FEATURES)


def history_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute delinquency history features for each loan-month using only the loan's prior months."""
    df = features.with_history_features(LoanBook(spark, input_dir).first_rows())
    return df.select(*KEY_COLUMNS, *features.HISTORY_FEATURES)


def rate_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each loan's interest rate with the monthly average and the rate on new loans."""
    book = LoanBook(spark, input_dir)
    df = features.with_rate_features(
        book.first_rows(), features.monthly_rates(book.panel)
    )
    return df.select(*KEY_COLUMNS, "market_rate", *features.RATE_FEATURES)


def feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the 31 point-in-time features that all models share."""
    stored_df = LoanBook(spark, input_dir).stored_features(
        OutputFolder(spark, output_dir)
    )
    return stored_df.selectExpr(*KEY_COLUMNS, *features.FEATURES)


def forward_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive delinquency, default, prepayment and next-state labels from subsequent panel months."""
    labelled = features.with_forward_labels(LoanBook(spark, input_dir).first_rows())
    return labelled.select(
        *KEY_COLUMNS, *(target.name for target in TARGETS), "following_state"
    )


def label_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure agreement between training labels and outcomes in subsequent panel months."""
    book = LoanBook(spark, input_dir)
    return lifecycle.label_agreement(book.first_rows(), book.calendar)


def loan_time_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each loan-month to a split. Fails if training and validation share a loan."""
    book = LoanBook(spark, input_dir)
    keys = book.panel.select(KEY_COLUMNS)
    splits.require_disjoint(splits.with_split(keys, book.calendar))
    return splits.with_split(keys.distinct(), book.calendar)


def target_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign train, calibration and holdout folds per target, excluding rows not fully observed."""
    book = LoanBook(spark, input_dir)
    return splits.target_folds(book.first_rows(), book.calendar)


def standardized_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the eight linear model inputs to z-scores using only training split statistics."""
    book = LoanBook(spark, input_dir)
    df = splits.with_split(book.features(), book.calendar)
    df = materialize(df.select(*KEY_COLUMNS, "split", *LINEAR_INPUTS))
    scaler = Scaler.fit(df.filter("split = 'train'"), LINEAR_INPUTS)
    z_scores = (f"{scaler.z_score(name)} AS z_{name}" for name in LINEAR_INPUTS)
    return df.selectExpr(*KEY_COLUMNS, "split", *z_scores)


def validation_sample(
    spark: SparkSession, input_dir: str, *, size: int = 6000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample of the default-risk model's validation rows for spot checks."""
    book = LoanBook(spark, input_dir)
    df = splits.validation_rows(book.first_rows(), DEFAULT_12M, book.calendar)
    return splits.sample(df.select(*KEY_COLUMNS, "label"), size, seed).select(
        *KEY_COLUMNS, "position", "label"
    )
