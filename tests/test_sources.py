"""Tests for reading inputs, writing outputs and upserting deliveries."""

import csv
import hashlib
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from panelrisk.plans.book import LoanBook
from panelrisk.plans.ingest import queries as ingest
from panelrisk.plans.ingest.job import delivery_scoring_job
from panelrisk.runtime import create_small_dataframe
from panelrisk.settings import Settings
from panelrisk.sources import documents, tapes
from panelrisk.sources.inputs import (
    InputFolder,
    SchemaError,
    read_with_record_ids,
    require_schema,
)
from panelrisk.sources.outputs import OutputFolder
from panelrisk.sources.partitioned import PartitionedTable
from panelrisk.sources.schemas import PANEL_SCHEMA, TABLE_SCHEMAS
from tests.books import configured, make_record, read_table_rows, table
from tests.compare import assert_same_rows, run_reference_sql

RAW_LINES_SCHEMA = "file_name string, line_no long, line_text string"


def format_tape_line(**overrides) -> str:
    buffer = io.StringIO()
    csv.DictWriter(buffer, list(PANEL_SCHEMA), lineterminator="").writerow(
        make_record() | overrides
    )
    return buffer.getvalue()


def classify(spark, lines):
    lines_df = create_small_dataframe(
        spark, [("t.csv", n, line) for n, line in enumerate(lines, 1)], RAW_LINES_SCHEMA
    )
    return tapes.classify_lines(lines_df).orderBy("line_no").collect()


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_line_is_rejected_with_first_matching_reason(spark):
    # These lines are synthetic, and the malformed ones are intentional.
    cases = {
        "": "SKIPPED",
        ",".join(PANEL_SCHEMA): "SKIPPED",
        format_tape_line(): "ACCEPTED",
        format_tape_line(
            origination_month="NA", days_past_due=-(2**31), last_updated_at="?"
        ): "ACCEPTED",
        " ": "FIELD_COUNT",
        format_tape_line() + ",": "FIELD_COUNT",
        format_tape_line(document_status="") + '"never closed': "FIELD_COUNT",
        format_tape_line(loan_id="NA", reporting_month="soon"): "MISSING_KEY",
        format_tape_line(reporting_month="2024-13", days_past_due="x"): "BAD_MONTH",
        format_tape_line(origination_month="2020-1"): "BAD_MONTH",
        format_tape_line(days_past_due=2**31): "BAD_NUMBER",
        format_tape_line(days_past_due="3.0"): "BAD_NUMBER",
        format_tape_line(current_balance="1e5"): "BAD_NUMBER",
        format_tape_line(current_balance=" 1"): "BAD_NUMBER",
        format_tape_line(current_balance="1,000.00"): "BAD_NUMBER",
    }
    assert [line.outcome for line in classify(spark, cases)] == list(cases.values())


def test_arbitrary_text_round_trips_through_tape_parsing(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("\",\\ #\té'x", k=rng.randint(1, 7))) for _ in range(500)
    ]
    texts.append('long, "quoted" ' * 20_000)
    lines = [
        format_tape_line(loan_id=text, servicer_name=text, document_status=text)
        for text in texts
    ]
    actual = [
        (r.loan_id, r.servicer_name, r.document_status) for r in classify(spark, lines)
    ]
    assert actual == [(text,) * 3 for text in texts]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{n if n % 7 else ''}\n" for n in range(1, 3001))
        )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines = tapes.read_tape_files(spark, str(tmp_path)).collect()
    assert len(lines) == 6000
    assert all(
        line.line_text == (str(line.line_no) if line.line_no % 7 else "")
        for line in lines
    )


def test_tape_ingest_is_idempotent(spark, medium_book, tmp_path):
    ingest.tape_ingest(spark, medium_book, tmp_path)
    ingested_df = ingest.tape_ingest(spark, medium_book, tmp_path)
    assert_same_rows(ingested_df, run_reference_sql("tape_ingest", medium_book))
    quarantine_df = OutputFolder(spark, tmp_path).read_table("tape_quarantine")
    assert_same_rows(quarantine_df, run_reference_sql("tape_rejections", medium_book))


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, small_book, tmp_path
):
    changed_df = ingest.panel_upsert(spark, small_book, tmp_path).filter(
        "change_type != 'KEPT'"
    )
    changed_partitions = {
        f"reporting_month={row.reporting_month}" for row in changed_df.collect()
    }
    files_before = list_parquet_files(tmp_path / "tables/panel")
    merged_df = ingest.panel_upsert(spark, small_book, tmp_path)
    assert_same_rows(merged_df, run_reference_sql("panel_upsert", small_book))
    rewritten = files_before - list_parquet_files(tmp_path / "tables/panel")
    assert {
        file.parent.name for file in rewritten
    } == changed_partitions and rewritten < files_before


def test_upsert_interrupted_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    schema = "id int, value string, part string"
    path = str(tmp_path / "t")
    target_table = PartitionedTable(spark, path, "part")
    target_table.create(
        create_small_dataframe(
            spark, [(1, "old", "a"), (2, "old", "a"), (3, "old", "b")], schema
        )
    )

    def clear_partition_then_fail(df, destination, *options):
        if destination == path:
            for file in list_parquet_files(tmp_path / "t/part=a"):
                file.unlink()
            raise InterruptedError
        PartitionedTable._write(target_table, df, destination, *options)

    monkeypatch.setattr(target_table, "_write", clear_partition_then_fail)
    with pytest.raises(InterruptedError):
        target_table.upsert(
            create_small_dataframe(spark, [(1, "new", "a"), (4, "new", "c")], schema),
            ["id"],
        )
    expected = [(1, "new", "a"), (2, "old", "a"), (3, "old", "b"), (4, "new", "c")]
    reopened_table = PartitionedTable(spark, path, "part")
    assert sorted(reopened_table.read().collect()) == expected
    assert not list_parquet_files(tmp_path / "t/part=a")

    reopened_table.upsert(
        create_small_dataframe(spark, [(5, "new", "b")], schema), ["id"]
    )
    assert sorted(spark.read.parquet(path).collect()) == [*expected, (5, "new", "b")]


def test_create_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        PartitionedTable(spark, str(tmp_path), "part").create(
            spark.sql("SELECT 1 id, 2 part")
        )
    assert (tmp_path / "keep.txt").exists()


def test_record_ids_follow_input_file_order(spark, tmp_path):
    header = ",".join(PANEL_SCHEMA)
    labelled_lines = [
        f"{header},next_state",
        *(f"{format_tape_line(days_past_due=n)},DPD30" for n in (1, 2)),
    ]
    unlabelled_lines = [
        header,
        *(format_tape_line(days_past_due=n) for n in range(3, 200)),
    ]
    (tmp_path / "z.csv").write_text("\n".join(labelled_lines))
    (tmp_path / "a.csv").write_text("\n".join(unlabelled_lines))
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        panel_df = read_with_record_ids(spark, f"{tmp_path}/z.csv", f"{tmp_path}/a.csv")
    assert panel_df.dtypes == list(TABLE_SCHEMAS["loan_months"].items())
    actual = sorted(
        panel_df.select("record_id", "days_past_due", "next_state").collect()
    )
    assert actual == [(n, n, "DPD30" if n < 3 else None) for n in range(1, 200)]


def test_report_round_trips_exactly(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " x ",
        "NA",
        'a,"b"',
        "back\\slash\\",
        "café",
        "two\nlines",
        "#",
        '"',
    ]
    df = create_small_dataframe(
        spark, [(t, n / 3) for n, t in enumerate(texts)], "text string, x double"
    )
    output = OutputFolder(spark, tmp_path)
    output.write_report("r", df)
    assert_same_rows(output.read_report("r", df.schema), df)


def test_first_rows_export_includes_all_panel_columns(spark, small_book, tmp_path):
    ingest.panel_first_rows(spark, small_book, tmp_path)
    schema = LoanBook(spark, small_book).panel.schema
    exported_df = OutputFolder(spark, tmp_path).read_report("panel_first_rows", schema)
    assert_same_rows(
        exported_df,
        run_reference_sql("first_rows", small_book).drop_columns("n_copies"),
    )


def test_csv_table_is_read_by_header_with_declared_types(spark, small_book, tmp_path):
    rows = read_table_rows(small_book, "loans")
    with open(tmp_path / "loans.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, [*sorted(rows[0]), "extra"], restval="NA")
        writer.writeheader()
        writer.writerows(
            {k: v for k, v in row.items() if v is not None} for row in rows
        )
    assert_same_rows(
        *(InputFolder(spark, book).table("loans") for book in (tmp_path, small_book))
    )


def test_schema_mismatch_or_missing_table_raises(spark, tmp_path):
    (tmp_path / "audit_findings.csv").write_text(
        "loan_id,reporting_month\nLN1,2024-01\n"
    )
    with pytest.raises(SchemaError, match="finding_type"):
        InputFolder(spark, tmp_path).table("audit_findings")
    with pytest.raises(FileNotFoundError, match="loans"):
        InputFolder(spark, tmp_path).table("loans")
    with pytest.raises(SchemaError):
        require_schema(
            spark.sql("SELECT 1 AS b, 2 AS a"), {"a": "int", "b": "int"}, "output"
        )


def test_nan_is_read_as_null(spark, tmp_path):
    panel_df = table(spark, "loan_months", [make_record(current_balance=float("nan"))])
    panel_df.write.parquet(
        f"{tmp_path}/loan_months.parquet", partitionBy="reporting_month"
    )
    row = InputFolder(spark, tmp_path).table("loan_months").first()
    assert (row.current_balance, row.reporting_month) == (None, "2024-03")


def test_settings_are_loaded_from_input_folder_and_validated(spark, tmp_path):
    (tmp_path / "settings.json").write_text('{"calendar": {"labelled_end": "2025-12"}}')
    assert LoanBook(spark, tmp_path).calendar.scoring_months.first == "2026-01"
    for invalid_settings in ({"calender": {}}, {"calendar": {"train_end": "2024-6"}}):
        with pytest.raises(ValueError):
            Settings.from_dict(invalid_settings)


def test_parse_glossary_keeps_last_valid_definition_per_field(spark):
    text = "| a | first |\n|---|---|\n | b | indented |\n| C | upper |\n| d | open\n|a|  last  |x|"
    documents_df = table(
        spark, "pack_documents", [{"file_name": documents.GLOSSARY, "file_text": text}]
    )
    assert documents.parse_glossary(documents_df).collect() == [("a", "last", 6)]
