"""Test for leakage: features only look back, labels only look ahead, and splits are disjoint."""

import pytest

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.dates import MonthRange
from panelrisk.operators import features, splits
from panelrisk.plans.book import FEATURE_TABLE, LoanBook
from panelrisk.plans.features.queries import validation_sample
from panelrisk.runtime import create_small_dataframe
from panelrisk.settings import Calendar
from panelrisk.sources.outputs import OutputFolder
from panelrisk.sources.schemas import LABEL_SCHEMA
from tests.books import copy_book, make_record, read_table_rows, table
from tests.compare import assert_same_rows


def test_features_exclude_keys_and_labels():
    assert len(set(features.FEATURES)) == 31
    assert not set(features.FEATURES) & {"record_id", *KEY_COLUMNS, *LABEL_SCHEMA}


def test_features_do_not_depend_on_future_months_or_labels(spark, small_book, tmp_path):
    past_rows = [
        row | dict.fromkeys(LABEL_SCHEMA)
        for row in reversed(read_table_rows(small_book, "loan_months"))
        if row["reporting_month"] <= "2024-01"
    ]
    as_of_df = LoanBook(
        spark, copy_book(small_book, tmp_path, loan_months=past_rows)
    ).features()
    expected_df = (
        LoanBook(spark, small_book)
        .features()
        .filter(MonthRange(last="2024-01").condition)
    )
    assert_same_rows(as_of_df.drop(*LABEL_SCHEMA), expected_df.drop(*LABEL_SCHEMA))


def test_history_window_spans_gaps_unless_using_calendar_months(spark):
    panel = [
        make_record(month="2023-01", current_status="DPD30"),
        make_record(month="2023-10"),
    ]
    panel = table(spark, "loan_months", panel)
    for calendar_months, expected in (
        (False, (1, 1, 1, 1, 0)),
        (True, (0, 1, 1, 1, 0)),
    ):
        history_df = features.with_history_features(panel, calendar_months).filter(
            "record_id = 1"
        )
        assert history_df.select(*features.HISTORY_FEATURES).first() == expected


def test_clipping_preserves_nulls(spark):
    columns = [
        "original_balance",
        "loan_age_months",
        "remaining_term_months",
        "days_past_due",
    ]
    cases = [
        (None, None, None, None),
        (0.0, -3, -5, 999),
        (1.0, 2**31 - 1, 2**31 - 1, -1),
    ]
    df = table(
        spark,
        "loan_months",
        [make_record(**dict(zip(columns, case))) for case in cases],
    )
    actual_df = features.with_snapshot_features(df).orderBy("record_id")
    actual_df = actual_df[
        "log_original_balance", "pct_term_elapsed", "balance_ratio", "days_past_due"
    ]
    assert actual_df.collect() == [(None,) * 4, (0, 0, None, 360), (0, 0.5, 2, 0)]


def test_market_rate_is_filled_for_months_without_originations(spark):
    ages = [5, 0, -1, 0, 9]
    rows = [
        make_record(month=f"2024-0{n}", loan_age_months=age, interest_rate=float(n))
        for n, age in enumerate(ages, 1)
    ]
    for look_ahead, first_rate in ((True, 2), (False, None)):
        rates = features.monthly_rates(table(spark, "loan_months", rows), look_ahead)
        assert [month.market_rate for month in sorted(rates.collect())] == [
            first_rate,
            2,
            2,
            4,
            4,
        ]


def test_bucket_is_determined_by_loan_id(spark):
    df = table(spark, "loan_months", [make_record("LN100000"), make_record("LNT00000")])
    buckets = splits.with_split(df, Calendar()).select("loan_id", "bucket")
    assert dict(buckets.collect()) == {"LN100000": 5, "LNT00000": 50}


def test_loan_in_both_splits_raises_leakage_error(spark):
    assignments = [("A", "train"), ("A", "val"), ("B", "val")]
    assignments = create_small_dataframe(
        spark, assignments, "loan_id string, split string"
    )
    with pytest.raises(splits.LeakageError):
        splits.require_disjoint(assignments)


def test_smaller_sample_is_prefix_of_larger_sample(spark, small_book):
    larger_df = validation_sample(spark, small_book, size=40)
    assert_same_rows(
        validation_sample(spark, small_book, size=15),
        larger_df.filter("position <= 15"),
    )


def test_stored_features_are_reused_until_input_changes(spark, small_book, tmp_path):
    book = copy_book(small_book, tmp_path)
    output = OutputFolder(spark, tmp_path / "out")
    stored_files = LoanBook(spark, book).stored_features(output).inputFiles()
    assert sorted(LoanBook(spark, book).stored_features(output).inputFiles()) == sorted(
        stored_files
    )
    copy_book(small_book, tmp_path, servicer_updates=[])
    assert not output.has_table(FEATURE_TABLE, LoanBook(spark, book).source)
    assert (
        LoanBook(spark, book)
        .stored_features(output)
        .filter("n_conflicts > 0")
        .isEmpty()
    )
