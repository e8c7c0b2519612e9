"""Builders for small test tables and loan books. All loans, servicers and notes are synthetic."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelrisk.runtime import create_small_dataframe
from panelrisk.sources.schemas import TABLE_SCHEMAS, to_ddl

_NON_NULL_COLUMNS = {
    "loan_months": {"record_id", "loan_id", "reporting_month"},
    "loans": {"loan_id"},
    "servicer_updates": set(),
    "score_log": {"loan_id", "reporting_month"},
    "reviewer_notes": {"note_id", "written_at", "bundle"},
}


def make_record(loan_id: str = "LN1", month: str = "2024-03", **values) -> dict:
    """Build a panel record that passes every rule by default, with overrides from `values`."""
    defaults = {
        "loan_id": loan_id,
        "reporting_month": month,
        "origination_month": "2020-01",
        "loan_age_months": 10,
        "remaining_term_months": 350,
        "original_balance": 200_000.0,
        "current_balance": 100_000.0,
        "interest_rate": 5.0,
        "servicer_name": "A",
        "current_status": "CURRENT",
        "days_past_due": 0,
        "prepayment_flag": 0,
        "default_flag": 0,
        "last_updated_at": f"{month}-15T10:00:00",
        "document_status": "COMPLETE",
    }
    return defaults | values


def update(loan_id: str = "LN1", month: str = "2024-03", **values) -> dict:
    """Build a servicer update that matches `make_record` by default, with overrides from `values`."""
    defaults = {
        "loan_id": loan_id,
        "update_month": month,
        "reported_balance": 100_000.0,
        "reported_status": "CURRENT",
        "reported_interest_rate": 5.0,
    }
    return defaults | values


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build the input table `name`. Missing values are null; `record_id` defaults to the row index."""
    numbered_rows = ({"record_id": index} | row for index, row in enumerate(rows))
    values = [
        [row.get(column) for column in TABLE_SCHEMAS[name]] for row in numbered_rows
    ]
    return create_small_dataframe(spark, values, to_ddl(TABLE_SCHEMAS[name]))


def read_table_rows(book_dir: str | Path, name: str) -> list[dict]:
    """Read one table of a loan book as a list of dicts."""
    return pq.read_table(Path(book_dir, f"{name}.parquet")).to_pylist()


def copy_book(book_dir: str, output_dir: Path, **overrides: list[dict]) -> str:
    """Copy a loan book to `output_dir`, replacing the rows of the tables in `overrides`."""
    for name in TABLE_SCHEMAS:
        arrow_table = pq.read_table(Path(book_dir, f"{name}.parquet"))
        if name in overrides:
            arrow_table = pa.Table.from_pylist(overrides[name], arrow_table.schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_dirty_book(book_dir: str, output_dir: Path) -> str:
    """Copy a loan book, injecting random nulls, duplicate rows and one hot loan-month key."""
    rng = random.Random(1)
    tables = {name: read_table_rows(book_dir, name) for name in _NON_NULL_COLUMNS}
    tables["reviewer_notes"] = list(
        {note["note_id"]: note for note in tables["reviewer_notes"]}.values()
    )
    panel, updates = tables["loan_months"], tables["servicer_updates"]
    scored_keys = {
        (row["loan_id"], row["reporting_month"]) for row in tables["score_log"]
    }
    loan_id, month = min(
        scored_keys & {(row["loan_id"], row["reporting_month"]) for row in panel}
    )
    next_record_id = max(row["record_id"] for row in panel) + 1
    panel += [
        row
        | {
            "record_id": next_record_id + offset,
            "loan_id": loan_id,
            "reporting_month": month,
        }
        for offset, row in enumerate(rng.choices(panel, k=12_000))
    ]
    hot_key = {"loan_id": loan_id, "update_month": month}
    updates += [row | hot_key for row in rng.choices(updates, k=300)]
    for name, rows in tables.items():
        for row in rows:
            for column in row:
                if column not in _NON_NULL_COLUMNS[name] and rng.random() < 0.04:
                    row[column] = None
    for name in ("servicer_updates", "reviewer_notes"):
        tables[name] += rng.choices(tables[name], k=20)
    return copy_book(book_dir, output_dir, **tables)


@contextmanager
def configured(spark: SparkSession, name: str, value: str):
    """Override one Spark setting for the duration of a `with` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def write_book(spark: SparkSession, output_dir: Path, **tables: list[dict]) -> str:
    """Write `tables` as a loan book. `servicer_updates` and `loans` default to empty tables."""
    for name, rows in ({"servicer_updates": [], "loans": []} | tables).items():
        pq.write_table(
            table(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
