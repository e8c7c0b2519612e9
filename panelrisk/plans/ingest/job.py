"""Job that computes trust and risk scores from a monthly delivery's raw tape lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS, TARGETS
from panelrisk.functions.dates import MonthRange
from panelrisk.operators import records
from panelrisk.operators.ranking import with_row_number
from panelrisk.operators.trust import trust_band
from panelrisk.plans.book import LoanBook
from panelrisk.plans.ingest.queries import (
    read_classified_lines,
    quarantine_rejected_lines,
)
from panelrisk.plans.saved_models import get_risk_model
from panelrisk.runtime import run_concurrently, map_concurrently, materialize
from panelrisk.sources import tapes
from panelrisk.sources.outputs import OutputFolder

SCORE_TABLE = "delivery_scores"


def delivery_scoring_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every delivered loan-month with the saved models, as if the delivery had been merged.

    Delivered lines replace all stored records for their loan-month, and the last line takes
    precedence. History features and monthly rates therefore use restated values, and only
    duplicates within the delivery are flagged. Malformed lines are quarantined. Scores are
    upserted by loan-month, so reprocessing a delivery is idempotent.
    """
    book = LoanBook(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    lines = materialize(read_classified_lines(book))
    df, models, _ = run_concurrently(
        lambda: _build_delivery_features(book, tapes.select_accepted_lines(lines)),
        lambda: map_concurrently(
            lambda target: get_risk_model(book, target, output), TARGETS
        ),
        lambda: quarantine_rejected_lines(lines, output),
    )
    for target, model in zip(TARGETS, models):
        df = model.score(df, target.probability)
    context_columns = [
        "source_file",
        "change_type",
        "rules_fired",
        "n_conflicts",
        "trust_score",
    ]
    risk_columns = (target.probability for target in TARGETS)
    scores = materialize(
        df.select(
            *KEY_COLUMNS,
            *context_columns,
            trust_band().alias("trust_band"),
            *risk_columns
        )
    )
    output.partitioned_table(SCORE_TABLE, "reporting_month").upsert(scores, KEY_COLUMNS)
    return scores


def _build_delivery_features(book: LoanBook, lines: DataFrame) -> DataFrame:
    """Build features for the delivered loan-months, with their `source_file` and `change_type`."""
    keys = materialize(
        lines.groupBy(KEY_COLUMNS).agg(F.max("file_name").alias("source_file"))
    )
    # Deduplication keeps the lowest record_id, so negate the position to keep the last line.
    numbered = with_row_number(lines, tapes.LINE).withColumn(
        "record_id", -F.col("position")
    )
    delivered = materialize(numbered.drop("position", *tapes.LINE))

    months = records.collect_months(keys) or [book.calendar.observed_end]
    is_affected_month = F.col("reporting_month").isin(months)
    affected_df = book.panel.filter(is_affected_month)
    unchanged_df = records.join_loan_months(
        affected_df, keys.select(KEY_COLUMNS), "left_anti", book.hot
    )
    merged = book.panel.filter(~is_affected_month).unionByName(unchanged_df)
    merged = merged.unionByName(delivered, allowMissingColumns=True)

    existing_keys = (
        affected_df.select(KEY_COLUMNS)
        .distinct()
        .withColumn("change_type", F.lit("UPDATED"))
    )
    changes = keys.join(existing_keys, KEY_COLUMNS, "left").fillna(
        "INSERTED", ["change_type"]
    )
    merged_book = LoanBook(book.spark, book.inputs.path, loan_months=merged)
    return records.join_partitioned_by_loan(
        merged_book.features(MonthRange(min(months), max(months))), changes, "inner"
    )
