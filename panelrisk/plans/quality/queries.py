"""Queries that validate panel records and compute trust scores."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.domain import KEY_COLUMNS
from panelrisk.operators import lifecycle, rules, trust
from panelrisk.operators.records import get_latest_records, with_copies
from panelrisk.plans.book import LoanBook
from panelrisk.sources.documents import parse_rule_catalogue


def record_rule_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every record against the book's rules, weighting violations by severity."""
    book = LoanBook(spark, input_dir)
    checked = rules.check_rules(with_copies(book.panel), book.rules)
    return checked.select(
        "record_id",
        *KEY_COLUMNS,
        "stale_months",
        "rules_fired",
        "n_rules_fired",
        "rule_violation_score"
    )


def rule_violation_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the records that violate each rule in the JSON catalogue."""
    catalogue_df = parse_rule_catalogue(
        LoanBook(spark, input_dir).table("pack_documents")
    )
    return rules.violation_summary(record_rule_checks(spark, input_dir), catalogue_df)


def relationship_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the cross-column implications that nearly always hold, with their violation counts."""
    return rules.check_implications(LoanBook(spark, input_dir).panel)


def reporting_continuity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify servicers that skip months, drop open loans or keep reporting closed loans."""
    book = LoanBook(spark, input_dir)
    return lifecycle.check_reporting_continuity(book.first_rows(), book.calendar)


def source_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile servicer updates against the panel and origination records by loan-month."""
    return LoanBook(spark, input_dir).reconciliation()


def record_trust_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each record's trust score and band from its violations, conflicts and staleness."""
    return LoanBook(spark, input_dir).scored_records().select(trust.TRUST_COLUMNS)


def servicer_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize record trust scores by servicer."""
    return trust.quality_by_segment(
        LoanBook(spark, input_dir).scored_records(), "servicer_name"
    )


def monthly_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize record trust scores by monthly batch."""
    return trust.monthly_quality(LoanBook(spark, input_dir).scored_records())


def least_trusted_loans(
    spark: SparkSession, input_dir: str, *, loan_id: str | None = None
) -> DataFrame:
    """Rank low-trust loans by their latest trust score, ascending, optionally filtered to `loan_id`."""
    book = LoanBook(spark, input_dir)
    columns = [
        "trust_score",
        "rules_fired",
        "n_conflicts",
        "servicer_name",
        "current_status",
    ]
    latest = get_latest_records(book.scored_first_rows(book.calendar.scoring_months))
    if loan_id is not None:
        latest = latest.filter(latest["loan_id"] == loan_id)
    return trust.rank_low_trust_loans(latest.select(*KEY_COLUMNS, *columns)).select(
        *KEY_COLUMNS, "position", *columns
    )
