"""Audit log of automatic fact-check decisions and subsequent human reviews for each note."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.literals import texts
from panelrisk.operators import grounding
from panelrisk.plans.book import LoanBook
from panelrisk.runtime import materialize, spread
from panelrisk.sources.inputs import conform_to_schema
from panelrisk.sources.outputs import OutputFolder
from panelrisk.sources.schemas import Schema, to_ddl

REVIEW_LOG = "review_decisions"
HUMAN_DECISIONS = ("ACCEPT", "REJECT", "CORRECT")
REVIEW_SCHEMA: Schema = {
    "note_id": "bigint",
    "decided_at": "timestamp",
    "decision": "string",
    "reason": "string",
}
_LOG_ENTRY_SCHEMA = REVIEW_SCHEMA | {"by_human": "boolean"}


class DecisionLog:
    """An append-only decision log in an output folder. Each entry is written exactly once."""

    def __init__(self, output: OutputFolder):
        self.output = output

    def entries(self) -> DataFrame:
        """Read all log entries, with the REVIEW_SCHEMA columns and `by_human`."""
        return self.output.read_log(REVIEW_LOG, to_ddl(_LOG_ENTRY_SCHEMA))

    def add_verdicts(self, notes: DataFrame) -> None:
        """Fact-check the `notes` that have no automatic decision yet, and log one for each."""
        unchecked = notes.join(
            self.entries().filter("NOT by_human"), "note_id", "left_anti"
        )
        auto_decisions = grounding.decisions(grounding.check_notes(unchecked))
        entries = auto_decisions.withColumnRenamed("logged_at", "decided_at")
        self._append(entries.selectExpr(*REVIEW_SCHEMA, "false AS by_human").distinct())

    def add_reviews(self, reviews: DataFrame) -> None:
        """Append human decisions matching REVIEW_SCHEMA, skipping duplicates.

        Raises ValueError and logs nothing if any review has no timestamp, has a decision outside
        HUMAN_DECISIONS or references a note with no automatic decision.
        """
        existing = self.entries()
        reviews = materialize(
            conform_to_schema(reviews, REVIEW_SCHEMA, "the decisions")
        )
        checked = existing.filter("NOT by_human").selectExpr("note_id", "true AS known")
        is_valid = f"known AND decided_at IS NOT NULL AND decision IN ({texts(HUMAN_DECISIONS)})"
        invalid_review = (
            reviews.join(checked, "note_id", "left")
            .filter(f"({is_valid}) IS NOT TRUE")
            .first()
        )
        if invalid_review:
            raise ValueError(f"this decision cannot be logged: {invalid_review}")
        self._append(reviews.selectExpr("*", "true AS by_human").subtract(existing))

    def standing(self) -> DataFrame:
        """Return each note's latest human decision, falling back to the automatic decision.

        Timestamp ties are broken by `decision` and then `reason`, both descending.
        """
        notes = (
            self.entries()
            .groupBy("note_id")
            .agg(
                F.expr("max(IF(by_human, NULL, decision)) AS auto_decision"),
                F.expr("count_if(by_human) AS n_reviews"),
                F.expr(
                    "max(IF(by_human, struct(decided_at, decision, reason), NULL)) AS last"
                ),
            )
        )
        return notes.selectExpr(
            "note_id",
            "auto_decision",
            "n_reviews",
            "coalesce(last.decision, auto_decision) AS decision",
            "last.reason",
            "coalesce(last.decision != auto_decision, false) AS overruled",
        )

    def _append(self, entries: DataFrame) -> None:
        entries = materialize(entries)
        if not entries.isEmpty():
            self.output.append_log(REVIEW_LOG, entries, f"entries-{uuid.uuid4().hex}")


def log_review_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decisions: str | None = None,
) -> DataFrame:
    """Log automatic and human decisions, and return the effective decision for each note.

    `decisions` is the path to a file or folder with `note_id`, `decided_at`, `decision` (ACCEPT,
    REJECT or CORRECT) and `reason`. It is read as JSON Lines unless its extension is `.parquet`
    or `.csv`. CSV files must have a header.
    """
    log = DecisionLog(OutputFolder(spark, output_dir))
    log.add_verdicts(spread(LoanBook(spark, input_dir).table("reviewer_notes")))
    if decisions:
        extension = decisions.rstrip("/").rpartition(".")[2]
        file_format = extension if extension in ("parquet", "csv") else "json"
        options = {
            "header": True,
            "escape": '"',
            "multiLine": file_format == "csv",
            "mode": "FAILFAST",
        }
        log.add_reviews(spark.read.load(decisions, file_format, **options))
    return log.standing()
