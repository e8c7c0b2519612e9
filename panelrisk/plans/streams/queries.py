"""Streaming queries that process all available input files and return the stored table.

A rerun with the same output folder processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.plans.book import LoanBook
from panelrisk.sources.outputs import OutputFolder
from panelrisk.streaming import notes, panel, updates


def stream_rule_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming panel records and maintain running violation counts per month and rule."""
    book = LoanBook(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    panel_stream = book.inputs.stream("loan_months")
    panel.monitor_rules(panel_stream, output, rules=book.rules).awaitTermination()
    return panel.rule_counts(output)


def stream_loan_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each loan's status and history, handling late and duplicate records."""
    book = LoanBook(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    panel.track_loans(book.inputs.stream("loan_months"), output).awaitTermination()
    return panel.read_loan_statuses(output)


def stream_update_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming servicer updates and reconcile them with the panel."""
    book = LoanBook(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    update_stream = book.inputs.stream("servicer_updates")
    loans = book.table("loans")
    updates.reconcile_updates(
        update_stream, book.panel, loans, output
    ).awaitTermination()
    return updates.reconciliation_table(output).read()


def stream_note_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fact-check incoming notes, log each exactly once, and count them per writer and month."""
    book = LoanBook(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    notes.audit_notes(book.inputs.stream("reviewer_notes"), output).awaitTermination()
    return notes.acceptance_table(output).read()
