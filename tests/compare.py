"""Helpers for running the reference SQL and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelrisk.plans import definitions
from panelrisk.sources.schemas import TABLE_SCHEMAS


def run_reference_sql(name: str, input_dir: str | Path) -> pa.Table:
    """Run the SQL definition `name` in DuckDB against the loan book in `input_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "**/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(definitions.build_statement(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (_sort_table(t) for t in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        if pa.types.is_floating(left.type):
            assert left.null_count == right.null_count, f"{name} has other nulls"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            mismatch_index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(f"{name} differs: got {rows[0]}, expected {rows[1]}")


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in fields])
    )
