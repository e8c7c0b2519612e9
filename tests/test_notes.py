"""Tests for note generation and fact-checking. All notes, model responses and keys are synthetic."""

import io
import json
import urllib.error
import uuid
from pathlib import Path

import pytest
from panelrisk.plans.notes import queries, reviews
from panelrisk.sources.outputs import OutputFolder
from panelrisk.sources.schemas import to_struct_ddl
from tests.books import table, write_book

FACTS = {
    "loan_id": "LN77",
    "reporting_month": "2025-01",
    "days_past_due": 1200,
    "prob_default_12m": 0.145,
    "trust_score": 0.85,
    "anomaly_score": 0.91234567,
    "rules_fired": ["R001", "R004"],
    "top_drivers": [{"feature": "balance_ratio=2", "shap": -0.4216}, {}],
}


def create_notes_table(spark, *rows):
    return table(
        spark, "reviewer_notes", [{"note_id": n} | row for n, row in enumerate(rows)]
    )


def test_latest_human_decision_takes_precedence_and_log_is_append_only(spark, tmp_path):
    texts = ["Trust 0.85.", "Trust 0.11.", "Trust 0.85."]
    notes = [
        {"note_id": n, "bundle": FACTS, "note_text": text}
        for n, text in enumerate(texts)
    ]
    book = write_book(spark, tmp_path, reviewer_notes=notes * 2)
    output_dir = tmp_path / "out"

    def submit_decisions(file_name: str, *lines: str) -> list:
        (tmp_path / file_name).write_text(
            "\n".join(["note_id,decided_at,decision,reason", *lines])
        )
        path = str(tmp_path / file_name)
        return sorted(
            reviews.log_review_decisions(
                spark, book, output_dir, decisions=path
            ).collect()
        )

    later = '0,2025-01-02T00:00:00.000001Z,CORRECT,"wrong ""month"", fixed"'
    submit_decisions("first.csv", later)
    contents_before = {file: file.read_bytes() for file in output_dir.rglob("*.json")}
    earlier = "0,2025-01-01T00:00:00Z,ACCEPT,fine"
    assert submit_decisions(
        "all.csv", later, earlier, earlier, "1,2025-01-01T00:00:00Z,REJECT,"
    ) == [
        (0, "ACCEPT", 2, "CORRECT", 'wrong "month", fixed', True),
        (1, "REJECT", 1, "REJECT", None, False),
        (2, "ACCEPT", 0, "ACCEPT", None, False),
    ]
    for i, invalid_line in enumerate(
        ["2,2025-01-01,MAYBE,", "9,2025-01-01,ACCEPT,", "2,,ACCEPT,"]
    ):
        with pytest.raises(ValueError, match="cannot be logged"):
            submit_decisions(f"wrong-{i}.csv", invalid_line)
    assert all(
        file.read_bytes() == content for file, content in contents_before.items()
    )
    assert OutputFolder(spark, output_dir).read_log(reviews.REVIEW_LOG).count() == 3 + 3
