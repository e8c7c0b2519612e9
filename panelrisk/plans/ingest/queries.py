"""Queries that load deliveries and deduplicate the raw panel."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.operators.records import deduplicate_by_hash, get_latest_records
from panelrisk.plans.book import LoanBook
from panelrisk.runtime import run_concurrently, materialize, spread
from panelrisk.sources import documents, tapes
from panelrisk.sources.outputs import OutputFolder

_LOAN_STATE_COLUMNS = [
    "current_balance",
    "current_status",
    "days_past_due",
    "servicer_name",
]


def tape_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered tapes into a table partitioned by month, and quarantine malformed lines.

    Returns the full table. Previously loaded lines are skipped.
    """
    output = OutputFolder(spark, output_dir)
    lines = materialize(read_classified_lines(LoanBook(spark, input_dir)))
    tape_table = output.partitioned_table("tape_records", "reporting_month")
    run_concurrently(
        lambda: tapes.append_new_lines(tape_table, tapes.select_accepted_lines(lines)),
        lambda: quarantine_rejected_lines(lines, output),
    )
    return tape_table.read()


def tape_load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each tape's skipped, accepted, superseded and rejected lines, with rejection reasons."""
    return tapes.build_load_report(read_classified_lines(LoanBook(spark, input_dir)))


def tape_rejections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rejected tape lines and their rejection reasons to send back to the servicer."""
    return tapes.select_rejected_lines(
        read_classified_lines(LoanBook(spark, input_dir))
    )


def panel_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered tapes into the stored panel, initialized from the deduplicated input panel.

    Returns every stored loan-month as INSERTED, UPDATED or KEPT relative to the initial load.
    """
    book = LoanBook(spark, input_dir)
    panel = OutputFolder(spark, output_dir).partitioned_table(
        "panel", "reporting_month"
    )

    def initialize_panel() -> None:
        if not panel.exists:
            df = deduplicate_by_hash(book.panel, book.hot).drop("n_copies")
            panel.create(df.withColumn("source_file", F.expr("string(NULL)")))

    def read_delivery() -> DataFrame:
        return materialize(
            tapes.get_latest_lines(
                tapes.select_accepted_lines(read_classified_lines(book))
            )
        )

    _, changes = run_concurrently(initialize_panel, read_delivery)
    tapes.upsert_delivery(panel, changes)
    change_type = """CASE WHEN source_file IS NULL THEN 'KEPT'
                          WHEN record_id IS NULL THEN 'INSERTED'
                          ELSE 'UPDATED' END AS change_type"""
    return panel.read().selectExpr(
        *KEY_COLUMNS,
        change_type,
        "source_file",
        *_LOAN_STATE_COLUMNS,
        "last_updated_at",
        "next_state"
    )


def panel_first_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by loan-month, keeping the first record received, and export the result as CSV."""
    df = deduplicate_by_hash(LoanBook(spark, input_dir).panel)
    OutputFolder(spark, output_dir).write_report(
        "panel_first_rows", df.drop("n_copies")
    )
    return df.select(
        *KEY_COLUMNS, "record_id", "n_copies", *_LOAN_STATE_COLUMNS, "document_status"
    )


def latest_loan_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the records to score: each loan's latest record in the unlabelled period."""
    book = LoanBook(spark, input_dir)
    return get_latest_records(
        book.first_rows(book.calendar.scoring_months.condition)
    ).select(
        *KEY_COLUMNS,
        "record_id",
        "current_status",
        "days_past_due",
        "current_balance",
        "servicer_name"
    )


def glossary_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the Markdown data dictionary into a table of field definitions."""
    return documents.parse_glossary(LoanBook(spark, input_dir).table("pack_documents"))


def quarantine_rejected_lines(lines: DataFrame, output: OutputFolder) -> None:
    """Quarantine the rejected rows of the classified `lines` once each, with their text and reason."""
    tapes.append_new_lines(
        output.partitioned_table("tape_quarantine", "reason"),
        tapes.select_rejected_lines(lines),
    )


def read_classified_lines(book: LoanBook) -> DataFrame:
    """Read every delivered line with its parsed values and load outcome."""
    return tapes.classify_lines(spread(book.table("tape_lines")))
