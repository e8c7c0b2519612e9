"""Tests for running totals, ranks and quantiles on groups that span multiple range partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelrisk.operators import ranking
from panelrisk.runtime import create_small_dataframe
from tests.books import configured
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def data():
    """Return skewed data: one dominant group, a third of values tied, and some null group keys."""
    rng = np.random.default_rng(0)
    values = np.where(rng.random(900) < 1 / 3, 0.5, rng.normal(size=900).round(1))
    groups = rng.choice(["big", "small", None, "tiny"], 900, p=[0.8, 0.1, 0.097, 0.003])
    weights = rng.integers(9, size=900)
    return pd.DataFrame({"id": range(900), "g": groups, "x": values, "w": weights})


@pytest.fixture(scope="module")
def rows(spark, data):
    return create_small_dataframe(
        spark, data.values.tolist(), "id long, g string, x double, w long"
    )


def test_running_totals_match_cumulative_sum(rows, data):
    actual = ranking.with_running_totals(
        rows, [F.desc("x"), "id"], {"s": "w"}, ["g"]
    ).toPandas()
    actual = actual.sort_values("id")
    weights = (
        data.sort_values(["x", "id"], ascending=[False, True])
        .groupby("g", dropna=False)
        .w
    )
    assert actual.s_upto.tolist() == weights.cumsum().sort_index().tolist()
    assert actual.s_total.tolist() == weights.transform("sum").sort_index().tolist()


def test_percentile_rank_averages_ties_across_partitions(rows, data):
    actual = (
        ranking.with_percentile_rank(rows, "x", ["id"], "p")
        .toPandas()
        .sort_values("id")
    )
    assert actual.p.tolist() == data.x.rank(pct=True).tolist()


def test_ranks_are_unchanged_with_single_partition(spark, rows, data):
    with configured(spark, "spark.sql.shuffle.partitions", "1"):
        ranked_df = ranking.with_percentile_rank(
            ranking.with_row_number(rows, ["id"]), "x", ["id"], "p"
        )
        actual = ranked_df.toPandas().sort_values("id")
    assert actual.p.tolist() == data.x.rank(pct=True).tolist()
    assert (actual.position == actual.id + 1).all()


def test_percentile_rank_spreads_constant_column_across_partitions(spark):
    ranked_df = ranking.with_percentile_rank(
        spark.range(4000).withColumn("x", F.lit(1)), "x", ["id"], "p"
    )
    partition_counts = ranked_df.groupBy(F.spark_partition_id(), "p").count().collect()
    assert {row["p"] for row in partition_counts} == {4001 / 2 / 4000}
    assert max(row["count"] for row in partition_counts) < 1500


def test_top_loans_deduplicates_loans_and_breaks_ties_by_key(spark):
    scores = [
        ("B", "2024-02", 9),
        ("B", "2024-01", 9),
        ("A", "2024-03", 9),
        ("C", "2024-01", 1),
    ]
    df = create_small_dataframe(
        spark, scores, "loan_id string, reporting_month string, score int"
    )
    top_rows = ranking.top_loans(df, F.desc("score"), 2).orderBy("position").collect()
    assert top_rows == [("A", "2024-03", 9, 1), ("B", "2024-01", 9, 2)]


def test_ranking_empty_input_returns_no_rows(rows):
    assert (
        ranking.with_row_number(rows.where("id < 0"), ["x", "id"], ["g"]).count() == 0
    )
    assert (
        ranking.with_percentile_rank(rows.where("id < 0"), "x", ["id"], "p").count()
        == 0
    )


def test_top_k_is_unchanged_above_single_task_limit(rows, monkeypatch):
    single_task_df = ranking.top_k(rows, ["x", "id"], 50)
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_TASK", 10)
    assert_same_rows(ranking.top_k(rows, ["x", "id"], 50), single_task_df)
