"""Tests that hot keys are split across tasks and that physical plans scale to large clusters."""

import re

import pytest
from pyspark.sql import functions as F

from panelrisk.operators.records import first_rows, with_copies
from panelrisk.operators.skew import NO_HOT_LOANS, find_hot_loans
from panelrisk.plans.book import LoanBook
from panelrisk.plans.catalog import catalog
from tests.books import configured
from tests.compare import assert_same_rows, run_reference_sql

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def flooded(spark):
    """Return 90,000 records, half of which share a single loan-month key."""
    return spark.range(90_000).selectExpr(
        "id AS record_id",
        "IF(id % 2 = 0, 'LN_stuck', concat('LN', id div 30)) AS loan_id",
        "IF(id % 2 = 0, '2024-01', concat('2024-0', 1 + id % 9)) AS reporting_month",
        "double(id) AS current_balance",
    )


def test_find_hot_loans_flags_only_skewed_loan(flooded):
    hot_df = flooded.where(find_hot_loans(flooded).is_hot)
    assert hot_df.select("loan_id").distinct().collect() == [("LN_stuck",)]


@pytest.mark.parametrize("operator", [first_rows, with_copies])
def test_hot_key_handling_does_not_change_results(flooded, operator):
    assert_same_rows(operator(flooded), operator(flooded, NO_HOT_LOANS))


def test_shuffle_join_spreads_hot_key_across_partitions(spark, flooded):
    with configured(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        joined = (
            with_copies(flooded).withColumn("task", F.spark_partition_id()).toPandas()
        )
    assert joined.task.value_counts().max() < 35_000


def test_features_match_reference_with_auto_broadcast_disabled(spark, small_book):
    with configured(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        features_df = LoanBook(spark, small_book).features()
        broadcast_join_keys = re.findall(
            r"BroadcastHashJoin \[(\w+)#\d+\]", get_executed_plan(features_df)
        )
        assert broadcast_join_keys == ["reporting_month"]
        assert get_executed_plan(features_df).count("BroadcastExchange") == 1
        expected = run_reference_sql("feature_matrix", small_book)
        assert_same_rows(features_df.select(expected.column_names), expected)


def test_feature_plan_shuffles_wide_panel_once(spark, small_book):
    with configured(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        plan = get_executed_plan(LoanBook(spark, small_book).features())
    plan_above_panel_scan = plan[: plan.index("FileScan")]
    assert plan_above_panel_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "record_trust_scores",
        "stored_model_scores",
        "tape_rejections",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_book, name):
    plan = get_executed_plan(catalog()[name](spark, small_book))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)


def test_tape_lines_are_parsed_once(spark, small_book):
    assert (
        get_executed_plan(catalog()["tape_rejections"](spark, small_book)).count(
            "from_csv"
        )
        == 1
    )
