"""Test that deduplicating the panel shuffles few rows beyond the duplicate loan-months."""

import pytest

from panelrisk.operators import records
from panelrisk.plans.ingest import queries
from tests.books import make_record, write_book
from tests.compare import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("name", ["panel_first_rows", "panel_upsert"])
def test_unique_records_skip_shuffle_by_loan(spark, tmp_path, monkeypatch, name):
    first_rows, input_counts = records.first_rows, []

    def spy_first_rows(panel, hot):
        input_counts.append(panel.count())
        return first_rows(panel, hot)

    monkeypatch.setattr(records, "first_rows", spy_first_rows)
    panel = [
        make_record("LN7", current_balance=None),
        *(make_record(f"LN{n}") for n in range(200)),
    ]
    panel += [make_record("LN9", servicer_name="B")] * 2
    book_dir = write_book(spark, tmp_path, loan_months=panel, tape_lines=[])
    assert_same_rows(
        getattr(queries, name)(spark, book_dir), run_reference_sql(name, book_dir)
    )
    assert 5 <= sum(input_counts) < 30
