"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import json
import re
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelrisk.plans.streams import queries
from panelrisk.runtime import create_small_dataframe
from panelrisk.sources.documents import RULE_CATALOGUE
from panelrisk.sources.inputs import InputFolder
from panelrisk.sources.outputs import OutputFolder
from panelrisk.streaming import notes, panel, sinks, updates
from panelrisk.streaming.tables import StreamTable, latest, total
from tests.books import make_record, write_book
from tests.compare import assert_same_rows, run_reference_sql

STREAMS = {
    "stream_rule_monitor": (panel, "loan_months"),
    "stream_loan_status": (panel, "loan_months"),
    "stream_update_reconciliation": (updates, "servicer_updates"),
    "stream_note_audit": (notes, "reviewer_notes"),
}


def start_stream_failing_before_commit(stream_df, on_batch, *args):
    def write_then_fail(batch_df, batch_id):
        on_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    return sinks.start(stream_df, write_then_fail, *args)


def test_running_stream_picks_up_files_in_initially_empty_folder(
    spark, small_book, tmp_path
):
    input_dir = tmp_path / "loan_months.parquet"
    output = OutputFolder(spark, tmp_path / "out")
    input_dir.mkdir()
    stream_df = InputFolder(spark, tmp_path).stream("loan_months")
    query = panel.monitor_rules(stream_df, output, every="1 second")
    try:
        shutil.copyfile(Path(small_book, input_dir.name), input_dir / "_arriving")
        (input_dir / "_arriving").rename(input_dir / "first.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = panel.rule_counts(output)
    assert_same_rows(counts_df, run_reference_sql("stream_rule_monitor", small_book))


def test_rule_monitor_uses_loan_book_rule_catalogue(spark, tmp_path):
    rule_entries = [
        {"id": "R001", "severity": "low", "condition": "current_balance < 10"},
        {"id": "R008", "severity": "low"},
        {"id": "own rule", "severity": "low", "condition": "interest_rate > 20"},
    ]
    records = [
        make_record(current_balance=5.0),
        make_record(),
        make_record("LN2", interest_rate=25.0),
    ]
    documents = [
        {"file_name": RULE_CATALOGUE, "file_text": json.dumps({"rules": rule_entries})}
    ]
    book = write_book(spark, tmp_path, loan_months=records, pack_documents=documents)
    counts_df = queries.stream_rule_monitor(spark, book).select("rule_id", "violations")
    assert dict(counts_df.collect()) == {"R001": 1, "R008": 2, "own rule": 1}


def test_small_batch_updates_only_affected_loans(spark, small_book, tmp_path):
    input_dir = tmp_path / "loan_months.parquet"
    output = OutputFolder(spark, tmp_path / "out")
    input_dir.mkdir()
    rows = pq.read_table(Path(small_book, input_dir.name))
    tables_dir = Path(output.path, "tables")

    def process_batch(file_name: str, batch) -> dict:
        pq.write_table(batch, input_dir / file_name)
        query = panel.track_loans(
            InputFolder(spark, tmp_path).stream("loan_months"), output
        )
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
        assert "StateStoreSave" in plan and "partial_min_by" in plan
        assert not re.search("Python|Arrow|Pandas", plan)
        return query.lastProgress

    process_batch("most.parquet", rows[5:])
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tables_dir.rglob("*.parquet")
    }
    progress = process_batch("few.parquet", rows[:5])
    n_loans = len(rows[:5]["loan_id"].unique())
    (state_metrics,) = progress["stateOperators"]
    assert progress["numInputRows"] == 5 and state_metrics["numRowsUpdated"] == n_loans
    assert state_metrics["customMetrics"]["rocksdbGetCount"] <= 3 * n_loans
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes_before.items()
    )
    new_files = set(tables_dir.rglob("*.parquet")) - set(mtimes_before)
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == n_loans
    statuses_df = panel.read_loan_statuses(output)
    assert_same_rows(statuses_df, run_reference_sql("stream_loan_status", small_book))


@pytest.mark.parametrize("merge, expected", [(latest, [8, 7]), (total, [20, 16])])
def test_stream_table_compacts_and_ignores_replayed_batches(
    spark, tmp_path, merge, expected
):
    for batch_id in [*range(9), 8, 3]:
        batch_df = create_small_dataframe(
            spark, [(batch_id % 2, batch_id)], "key int, value long"
        )
        StreamTable(spark, str(tmp_path), ["key"], merge).add(batch_df, batch_id)
    stored_df = StreamTable(spark, str(tmp_path), ["key"], merge).read()
    assert sorted(stored_df.collect()) == list(enumerate(expected))
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 2


def test_map_side_deduplication_reduces_hot_key_and_keeps_earliest_record(spark):
    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "-id AS record_id", "IF(id = 7, 'a', NULL) AS k"
    )
    deduplicated = sinks.deduplicate_map_side(df, ["k"], least="record_id").collect()
    assert len(deduplicated) < 10 and {(-7, "a"), (-49_999, None)} <= set(deduplicated)
