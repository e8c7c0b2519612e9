"""Tests for the data pack, which stores its job's output and is a valid input directory."""

import hashlib
import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from panelrisk.runtime import create_small_dataframe
from panelrisk.sources.documents import write_document_files
from tests.books import copy_book, read_table_rows


def read_csv_output(output_dir: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, keep_default_na=False) for part in output_dir.glob("*.csv")
    )


@pytest.fixture(scope="module")
def book(small_book, tmp_path_factory):
    """Create a loan book with synthetic servicer names that cover CSV edge cases."""
    panel = read_table_rows(small_book, "loan_months")
    for row, name in zip(
        panel, ['two\nlines, "quoted"', "", " padded ", "back\\slash", None]
    ):
        row["servicer_name"] = name
    return copy_book(small_book, tmp_path_factory.mktemp("book"), loan_months=panel)


@pytest.fixture(scope="module")
def pack(tmp_path_factory):
    return tmp_path_factory.mktemp("out") / "pack"


def test_write_document_files_rejects_path_traversal(spark, tmp_path):
    documents = create_small_dataframe(
        spark, [("../escaped", "")], "file_name string, file_text string"
    )
    with pytest.raises(ValueError, match="not the name of a file"):
        write_document_files(documents, str(tmp_path / "documents"))
