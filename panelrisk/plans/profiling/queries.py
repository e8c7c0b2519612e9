"""Queries that profile the raw panel, including duplicates and implausible values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import TARGETS
from panelrisk.operators import profiling
from panelrisk.operators.splits import period
from panelrisk.plans.book import LoanBook
from panelrisk.sources.schemas import PANEL_SCHEMA

MISSINGNESS_SEGMENTS = ["servicer_name", "source_system"]

# Columns monitored for drift.
NUMERIC_DRIFT_FEATURES = (
    "interest_rate",
    "current_balance",
    "loan_age_months",
    "remaining_term_months",
    "days_past_due",
)
DRIFT_FEATURES = (
    *NUMERIC_DRIFT_FEATURES,
    "credit_score_band",
    "ltv_band",
    "dti_band",
    "state",
    "loan_purpose",
    "servicer_name",
    "current_status",
    "document_status",
    "source_system",
)


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an exact profile of every column for the labelled and unlabelled periods."""
    return profiling.profile(
        read_panel_with_period(LoanBook(spark, input_dir)), "period"
    )


def column_profile_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a low-cost approximate profile of every column per monthly batch using sketches."""
    panel = LoanBook(spark, input_dir).panel.drop("record_id")
    return profiling.approximate_profile(panel, "reporting_month")


def column_top_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five most frequent values of every string column in each period."""
    return profiling.top_values(
        read_panel_with_period(LoanBook(spark, input_dir)), "period"
    )


def missingness_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure whether missing values are concentrated in particular servicers or source systems."""
    panel = LoanBook(spark, input_dir).panel
    return profiling.missingness(panel, MISSINGNESS_SEGMENTS, list(PANEL_SCHEMA))


def top_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 15 most strongly correlated pairs of numeric columns."""
    return profiling.top_correlations(
        LoanBook(spark, input_dir).panel.drop("record_id")
    )


def panel_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each period's size, month range, label rates, and status and exception distributions."""
    return summarize_records(read_panel_with_period(LoanBook(spark, input_dir)))


def read_panel_with_period(book: LoanBook) -> DataFrame:
    """Return the panel with `record_id` dropped and a `period` column added."""
    return book.panel.drop("record_id").select("*", period(book.calendar))


def summarize_records(df: DataFrame) -> DataFrame:
    """Compute `panel_summary` for any labelled DataFrame with a `period` column."""
    label_columns = [target.label for target in TARGETS]
    columns = ["current_status", *label_columns, "exception_required", "exception_type"]
    return profiling.value_distribution(df, "period", columns)
