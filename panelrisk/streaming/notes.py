"""Streaming query that fact-checks incoming notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.operators import grounding
from panelrisk.runtime import run_concurrently, materialize
from panelrisk.sources.outputs import OutputFolder
from panelrisk.streaming.sinks import deduplicate_stream, start
from panelrisk.streaming.tables import StreamTable, total

AUDIT_LOG = "arriving_note_audit"
DECISION_LOG = "arriving_note_decisions"


def acceptance_table(output: OutputFolder) -> StreamTable:
    """Return the table of acceptance counts per month and writer maintained by `audit_notes`."""
    path = output.table_path("note_acceptance")
    return StreamTable(output.spark, path, ["written_month", "writer"], total)


def audit_notes(
    notes_df: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Log each note's verdict and decision exactly once, and update the acceptance counts.

    Spark's state store retains every `note_id`, so duplicates are dropped however late they arrive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(grounding.check_notes(batch_df))
        verdict = F.struct(*grounding.VERDICT).alias("verdict")
        audit_df = checked_df.select(
            "note_id",
            "written_at",
            "writer",
            "note_text",
            "bundle.artifact_ids",
            verdict,
        )
        run_concurrently(
            lambda: output.append_log(AUDIT_LOG, audit_df, batch_id),
            lambda: output.append_log(
                DECISION_LOG, grounding.decisions(checked_df), batch_id
            ),
            lambda: acceptance_table(output).add(
                grounding.acceptance_counts(checked_df), batch_id
            ),
        )

    return start(
        deduplicate_stream(notes_df, ["note_id"]),
        process_batch,
        output,
        "note_audit",
        every,
    )
