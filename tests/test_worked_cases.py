"""Query tests on small datasets with hand-calculated expected results. All loans are synthetic."""

import math

import pytest

from panelrisk.domain import STATES
from panelrisk.functions.dates import MonthRange, shift_month
from panelrisk.operators import features, splits
from panelrisk.plans.features.queries import forward_labels, label_agreement
from panelrisk.plans.projection import queries as projection
from panelrisk.plans.quality import queries as quality
from panelrisk.settings import Calendar
from tests.books import make_record, table, update, write_book
from tests.compare import assert_same_rows


def build_loan_history(
    loan_id: str, first_month: str, state_codes: str, **overrides
) -> list[dict]:
    """Build a loan's records from one state code per month. A dot marks a missing month."""
    state_by_code = dict(zip("C369DP", STATES))
    return [
        make_record(
            loan_id,
            shift_month(first_month, offset),
            current_status=state_by_code[code],
            default_flag=int(code == "D"),
            prepayment_flag=int(code == "P"),
            **overrides,
        )
        for offset, code in enumerate(state_codes)
        if code != "."
    ]


@pytest.fixture(scope="module")
def loan_ids(spark):
    """Return the training loan IDs and the held-out loan IDs."""
    ids_df = spark.range(40).selectExpr("concat('LN', id) AS loan_id")
    split_rows = ids_df.select("loan_id", splits.is_held_out(Calendar())).collect()
    return [
        [loan_id for loan_id, held_out in split_rows if held_out == flag]
        for flag in (False, True)
    ]


@pytest.fixture(scope="module")
def cohort_book(spark, loan_ids, tmp_path_factory):
    """Write a loan book with four cohort loans, two non-cohort loans and a uniform six-state model."""
    (train_id, *_), held_out_ids = loan_ids
    loan_specs = zip(held_out_ids, ["C.D", "3P", "CCC", "C", "PP"], "AABBA")
    panel = build_loan_history(train_id, "2024-07", "CD")
    for loan_id, state_codes, band in loan_specs:
        panel += build_loan_history(
            loan_id, "2024-07", state_codes, credit_score_band=band
        )
    intercept = {
        "model_name": "next_state",
        "feature": "intercept",
        "category": "",
        "weight": 0.0,
    }
    weights = [intercept | {"outcome": state} for state in STATES]
    book_dir = tmp_path_factory.mktemp("cohort")
    return write_book(spark, book_dir, loan_months=panel, model_weights=weights)


def test_reporting_continuity_counts_gaps_dropouts_and_post_termination_rows_by_servicer(
    spark, tmp_path
):
    panel = build_loan_history("LN1", "2025-07", "C..C.C") + build_loan_history(
        "LN2", "2025-01", "CC"
    )
    panel += build_loan_history("LN3", "2025-01", "CPPC", servicer_name="B")
    result_df = quality.reporting_continuity(
        spark, write_book(spark, tmp_path, loan_months=panel)
    )
    assert sorted(result_df.collect()) == [("A", 5, 2, 3, 1, 0), ("B", 4, 0, 0, 0, 2)]


def test_forward_labels_use_subsequent_rows_and_are_compared_with_stored_labels(
    spark, tmp_path
):
    panel = build_loan_history("LN1", "2023-01", "CC.CC3D", next_12m_default_flag=1)
    for row, stored_label in zip(panel, [1, 1, 0, 1, None, 0], strict=True):
        row["next_3m_delinquency_flag"] = stored_label
    book = write_book(spark, tmp_path, loan_months=panel)
    assert [row[2:] for row in sorted(forward_labels(spark, book).collect())] == [
        (0, 1, 1, 0, "CURRENT"),
        (1, 1, 1, 0, "CURRENT"),
        (1, 1, 1, 0, "CURRENT"),
        (1, 1, 1, 0, "DPD30"),
        (0, 0, 1, 0, "DEFAULT"),
        (0, 0, 0, 0, "DEFAULT"),
    ]
    assert sorted(label_agreement(spark, book).collect()) == [
        ("default_12m", 6, 5, 1, 0, pytest.approx(500 / 6)),
        ("delinq_3m", 5, 2, 1, 1, 60),
    ]


def test_vintage_curves_account_for_delayed_entry_and_censoring(spark, tmp_path):
    histories = {"LN1": "CDD", "LN2": "CCP", "LN3": "CC", "LN4": ".CC"}
    panel = [
        row
        for loan_id, codes in histories.items()
        for row in build_loan_history(loan_id, "2020-01", codes)
    ]
    loans = [
        {"loan_id": loan_id, "origination_month": "2020-01", "vintage": "2020"}
        for loan_id in histories
    ]
    book = write_book(spark, tmp_path, loan_months=panel, loans=loans)
    assert sorted(projection.vintage_incidence_curves(spark, book).collect()) == [
        ("2020", 0, 3, 0, 0, 0, 0),
        ("2020", 1, 4, 1, 0, 1 / 4, 0),
        ("2020", 2, 2, 0, 1, 1 / 4, 3 / 4 / 2),
    ]


@pytest.mark.parametrize(
    "first, last", [(1, 1), (2, 3), (5, 5), (7, 7), (7, 9), (10, 10)]
)
def test_monthly_rates_for_range_match_filtered_full_history_rates(spark, first, last):
    months = {n: f"2024-{n:02d}" for n in range(1, 11)}
    loan_ages = {4: 0, 9: 0}
    rows = [
        make_record(
            "LN1", month, interest_rate=float(n), loan_age_months=loan_ages.get(n, 5)
        )
        for n, month in months.items()
    ]
    rows += [
        make_record("LN1", months[n], loan_age_months=0) for n in (2, 5, 6)
    ]  # Age 0 only in later duplicates
    panel_df = table(spark, "loan_months", rows)
    month_range = MonthRange(months[first], months[last])
    expected_df = features.monthly_rates(panel_df).filter(month_range.condition)
    assert_same_rows(
        features.monthly_rates_for_months(panel_df, month_range), expected_df
    )


def test_relationship_checks_return_only_high_confidence_rules(spark, tmp_path):
    panel = [
        make_record(
            current_status="PREPAID",
            prepayment_flag=int(n > 0),
            current_balance=float(n < 3),
        )
        for n in range(50)
    ]
    panel += [make_record(loan_age_months=0, loss_severity_band="NA")] * 150
    result_df = quality.relationship_checks(
        spark, write_book(spark, tmp_path, loan_months=panel)
    )
    assert sorted(result_df.collect()) == [
        ("new_loan_current", 150, 0, 75, 100),
        ("prepaid_has_flag", 50, 1, 25, 98),
    ]
