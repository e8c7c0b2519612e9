"""Tests for line deduplication across batches, incremental loads and compactions."""

import random
from collections import Counter

import pytest

from panelrisk.llm.line_dedup import dedup_lines_incremental, dedup_lines
from panelrisk.llm.line_index import LineIndex
from tests.llm.corpora import documents

ROWS = [
    (1, "a shared notice\nshort\na shared notice"),
    (1, "a shared notice\nshort\na shared notice"),
    (5, "its own first line\n  A Shared NOTICE\t\nshort"),
    (9, "its own first line"),
    (None, "only without an id\nits own first line"),
    (7, None),
]
EXPECTED_ROWS = [
    (1, "a shared notice\nshort\na shared notice", 3, 0),
    (1, "a shared notice\nshort\na shared notice", 3, 0),
    (5, "its own first line\nshort", 3, 1),
    (9, "", 1, 1),
    (None, "only without an id", 2, 1),
    (7, "", 1, 0),
]


@pytest.mark.parametrize("n_batches", [1, 5])
def test_lowest_doc_id_keeps_line_regardless_of_batch_count(spark, n_batches):
    docs = documents(spark, ROWS)
    deduplicated = dedup_lines(docs, n_batches=n_batches)
    assert deduplicated.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((*row[:2], *row[-2:]) for row in deduplicated.collect()) == Counter(
        EXPECTED_ROWS
    )


def test_dedup_matches_single_pass_reference(spark):
    rng = random.Random(0)
    first_doc_ids = {}
    expected = {}
    lines = [
        f"{prefix} {n}"
        for prefix in ("Line no", "LINE NO", " \tline no")
        for n in range(150)
    ]
    lines_by_doc = {n: rng.choices(lines, k=rng.randint(1, 8)) for n in range(-50, 100)}
    for doc_id, doc_lines in lines_by_doc.items():
        keys = [line.strip().lower() for line in doc_lines]
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        expected[doc_id] = "\n".join(
            line for line, keep in zip(doc_lines, keep_mask) if keep
        )
    docs = documents(
        spark,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()],
    )
    assert dict(dedup_lines(docs).select("doc_id", "text").collect()) == expected


def test_incremental_dedup_drops_lines_seen_in_any_earlier_batch(spark, tmp_path):
    def ingest_batch(batch_id: int) -> str:
        text = "\n".join(f"line of delivery {i}" for i in range(batch_id + 1))
        index = LineIndex(spark, str(tmp_path), fan_in=2)
        return (
            dedup_lines_incremental(
                documents(spark, [(-batch_id, text)]), index, str(batch_id)
            )
            .first()
            .text
        )

    assert list(map(ingest_batch, range(5))) == [
        f"line of delivery {i}" for i in range(5)
    ]
    assert ingest_batch(1) == "line of delivery 1"
    levels = LineIndex(spark, str(tmp_path)).levels
    assert list(map(len, levels)) == [1, 0, 1]
    assert not spark.catalog.listTables(pattern="line_run_*")
    assert spark.read.parquet(f"{tmp_path}/{levels[2][0]}").count() == 4


def test_sort_merge_join_does_not_shuffle_existing_runs(spark, tmp_path, monkeypatch):
    index, plans = LineIndex(spark, str(tmp_path)), []
    original_write_run = index._write_run

    def write_run_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_run(df)

    monkeypatch.setattr(index, "_write_run", write_run_spy)
    for size in (10, 20, 30):
        lines = spark.range(size).selectExpr(
            "id AS doc_id", "binary(string(id)) AS line_hash"
        )
        assert index.admit(str(size), lines).count() == 10
    assert plans[-1].count("SortMergeJoin") == 2 and plans[-1].count("Exchange") == 1
