"""Streaming query that reconciles incoming servicer updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelrisk.operators.reconciliation import SecondSource
from panelrisk.operators.records import first_rows, filter_by_loan_months
from panelrisk.operators.skew import NO_HOT_LOANS, find_hot_loans
from panelrisk.runtime import run_concurrently, materialize
from panelrisk.sources.outputs import OutputFolder
from panelrisk.streaming.sinks import deduplicate_stream, start
from panelrisk.streaming.tables import StreamTable, total


def reconciliation_table(output: OutputFolder) -> StreamTable:
    """Return the table maintained by `reconcile_updates`, with one row per loan-month."""
    path = output.table_path("update_reconciliation")
    return StreamTable(output.spark, path, ["reporting_month", "loan_id"], total)


def reconcile_updates(
    updates_df: DataFrame,
    panel_df: DataFrame,
    loans: DataFrame,
    output: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Compare each new update with its loan-month's first record and maintain running totals.

    Spark's state store retains every update, so a redelivered update is counted only once.
    """
    hot_loans = find_hot_loans(panel_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        keys_df = batch_df.selectExpr(
            "loan_id", "update_month AS reporting_month"
        ).distinct()
        source, records_df = run_concurrently(
            lambda: SecondSource.prepare(batch_df, loans),
            lambda: filter_by_loan_months(panel_df, keys_df, hot_loans),
        )
        reconciled_df = source.reconcile(
            first_rows(records_df, hot_loans), NO_HOT_LOANS
        )
        reconciliation_table(output).add(
            reconciled_df.drop("max_balance_rel_diff"), batch_id
        )

    deduplicated_df = deduplicate_stream(updates_df, updates_df.columns)
    return start(deduplicated_df, process_batch, output, "update_reconciliation", every)
