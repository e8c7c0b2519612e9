"""Test the queries against reference SQL, on empty tables, and as pipeline stages."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelrisk import cli, llm
from panelrisk.llm import definitions, queries
from panelrisk.plans.catalog import catalog
from panelrisk.runtime import map_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    OTHER_TABLES,
    run_reference_sql,
    ids,
    prose,
    read_table_rows,
    write_corpus,
)

REFERENCE_SQL = {
    queries.exact_dedup: definitions.EXACT_DEDUP_SQL,
    queries.line_dedup: definitions.LINE_DEDUP_SQL,
    queries.license_scan: definitions.LICENSE_BASE_PHRASES_SQL,
    queries.lm_scoring: definitions.UNIGRAM_SCORES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.jaccard_join,
    queries.toxicity,
    queries.decontamination,
    queries.quality_classifier,
    queries.domain_mixing,
    queries.merkle_manifest,
    queries.simhash_dedup,
]
NON_DOCUMENT_QUERIES = [
    queries.html_extraction,
    queries.conversation_prefixes,
    queries.mixed_corpus,
]
# Synthetic texts that cover edge cases in the SQL definitions.
EDGE_CASE_TEXTS = [
    "CC BY cc-by CC\nby cc by_nc, cc by, all rights reservedé, ALL RIGHTS RESERVED",
    "general public general public license general public",
    " A Repeated Line \r\n\ta repeated line\nÄ repeated line\n123456789\n",
    "A REPEATED LINE\nä repeated line\n123456789\n" + "\U0001f600" * 5,
    "\U0001f600" * 5 + "\n\n",
    "ab c d",
    "a bc d",
    "abcd",
]


@pytest.fixture(scope="module")
def rough_corpus(small_book, tmp_path_factory):
    rows = [
        *read_table_rows(small_book),
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS, 8000),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), small_book, rows)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, rough_corpus, query):
    expected = run_reference_sql(REFERENCE_SQL[query], rough_corpus)
    actual_df = query(spark, rough_corpus)
    assert_same_rows(
        actual_df.select(actual_df.columns[: expected.num_columns]), expected
    )


@pytest.mark.parametrize(
    "query",
    [queries.exact_dedup, queries.license_scan, queries.domain_mixing],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_book, monkeypatch, query):
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )
    captured_dfs.append(query(spark, small_book))
    for df in captured_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_empty_tables_return_empty_results(spark, small_book, tmp_path):
    corpus_dir = write_corpus(tmp_path, small_book, [])
    for name in OTHER_TABLES:
        path = tmp_path / f"{name}.parquet"
        pq.write_table(pq.read_schema(path).empty_table(), path)
    all_queries = [
        *REFERENCE_SQL,
        *QUERIES_WITHOUT_SQL,
        *NON_DOCUMENT_QUERIES,
        corpus_pipeline.run,
    ]
    assert not any(
        map_concurrently(lambda query: query(spark, corpus_dir).collect(), all_queries)
    )


@pytest.mark.parametrize("texts", [[None, " "], ["one"]], ids=["no words", "one word"])
def test_minimal_corpus_returns_one_row_per_document(
    spark, small_book, tmp_path, texts
):
    corpus_dir = write_corpus(tmp_path, small_book, list(enumerate(texts, 1)))
    document_queries = [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL]
    results = map_concurrently(
        lambda query: query(spark, corpus_dir).collect(), document_queries
    )
    assert list(map(len, results)) == [len(texts)] * len(document_queries)


def test_cli_exposes_every_query(spark, small_book, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["html_extraction", "--input", small_book, "--output", str(tmp_path)], llm)
    n_pages = len(read_table_rows(small_book, "pages"))
    assert pq.read_table(tmp_path / "results/html_extraction").num_rows == n_pages
    assert set(catalog(llm).values()) == {
        *REFERENCE_SQL,
        *QUERIES_WITHOUT_SQL,
        *NON_DOCUMENT_QUERIES,
    }


@pytest.fixture(scope="module")
def stages(spark, small_book, tmp_path_factory):
    """Return each stage's output for a sample corpus with edge cases and injected test rows."""
    footer = "Every page ends with this line."
    benchmark_text = read_table_rows(small_book, "benchmark")[0][1]
    injected_rows = [
        (7000, prose(300, 1)),
        (7001, " ".join(f"{word}###" for word in prose(200, 2).split())),
        (7002, f"{prose(100, 3)}\n{footer}"),
        (7003, f"{prose(100, 4)}\n{footer}"),
        (7004, f"{prose(300, 1)} more"),
        (7005, f"{prose(100, 5)} {' '.join(benchmark_text.split())} {prose(100, 6)}"),
        (6000, prose(400, 7).replace(". ", ".\n")),
        (6001, prose(400, 7).replace(". ", ".\n") + " and a new end"),
    ]
    rows = [*read_table_rows(small_book), *EDGE_CASE_ROWS, *injected_rows]
    corpus_dir = write_corpus(tmp_path_factory.mktemp("raw"), small_book, rows)
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, corpus_dir, str(output_dir))
    return [spark.read.parquet(str(path)) for path in sorted(output_dir.iterdir())]


class TestPipeline:
    def test_each_stage_removes_expected_content(self, stages):
        ids_by_stage = [
            {row.doc_id for row in df.where("doc_id BETWEEN 7000 AND 7999").collect()}
            for df in stages[:4]
        ]
        assert ids_by_stage[0] == ids_by_stage[1] == {7000, 7002, 7003, 7004, 7005}
        assert ids_by_stage[1] - ids_by_stage[2] == {7004} and ids_by_stage[
            2
        ] - ids_by_stage[3] == {7005}
        texts = dict(stages[3].select("doc_id", "text").collect())
        assert texts[7002].endswith("line.") and texts[7003] == prose(100, 4)

    def test_multiline_near_duplicate_is_fully_removed(self, stages):
        ids_by_stage = [
            ids(df.where("doc_id IN (6000, 6001)").collect()) for df in stages[:4]
        ]
        assert ids_by_stage == [[6000, 6001], [6000], [6000], [6000]]

    def test_later_stages_handle_null_and_empty_text(self, spark, small_book, tmp_path):
        rows = [(1, None, "en"), (2, ""), (None, " "), (3, prose(60_000, 3), "en")]
        docs = queries.read_table(
            spark, write_corpus(tmp_path, small_book, rows), "documents"
        )

        def get_output_ids(stage) -> list:
            return ids(stage[1](spark, docs, small_book).collect())

        all_ids = [1, 2, 3, None]
        actual = map_concurrently(get_output_ids, corpus_pipeline.STAGES[1:])
        assert actual == [all_ids, [1, 3], all_ids, [3]]

    def test_stages_preserve_documents_schema(self, spark, small_book, stages):
        expected_dtypes = queries.read_table(spark, small_book, "documents").dtypes
        assert [df.dtypes for df in stages[:4]] == [expected_dtypes] * 4
        assert stages[1].where("n_chars IS DISTINCT FROM char_length(text)").isEmpty()

    def test_edge_case_rows_have_expected_counts(self, stages):
        first_counts, _, third_counts = (
            Counter(row.doc_id for row in df.collect()) for df in stages[:3]
        )
        assert [first_counts[doc_id] for doc_id in (9001, 9002, 9003, 9004, 9006)] == [
            0,
            0,
            0,
            1,
            2,
        ]
        assert [third_counts[doc_id] for doc_id in (9004, 9006, 9007, None)] == [
            1,
            1,
            2,
            1,
        ]

    def test_mixing_repeats_rows_by_sampling_rate(self, stages):
        copy_counts = (
            stages[4].groupBy("doc_id", "text", "rate").agg(F.max("copy_no").alias("n"))
        )
        assert (
            copy_counts.where("abs(n - rate) >= 1").isEmpty()
            and not copy_counts.where("n > 1").isEmpty()
        )
        assert copy_counts.join(stages[3], "text", "left_anti").isEmpty()

    def test_stages_drop_conflicting_input_columns(self, spark, small_book, stages):
        extra_columns = dict.fromkeys(
            ["score", "row_key", "verdict", "n_lines", "rate"], F.lit("extra")
        )
        inputs = [stages[0], *stages[:4]]

        def get_output_dtypes(stage_index: int) -> list:
            _, stage = corpus_pipeline.STAGES[stage_index]
            return stage(
                spark, inputs[stage_index].withColumns(extra_columns), small_book
            ).dtypes

        assert map_concurrently(get_output_dtypes, range(5)) == [
            df.dtypes for df in stages
        ]
