"""Tests for validation rules, reconciliation and trust scores against known expected results."""

import json
import math
import random

import pytest

from panelrisk.operators import rules, trust
from panelrisk.operators.reconciliation import MAX_JOINED_UPDATES, SecondSource
from panelrisk.operators.records import first_rows, with_copies
from panelrisk.plans.book import trust_table
from panelrisk.plans.quality.queries import record_trust_scores, rule_violation_summary
from panelrisk.plans.quality.revision import rule_revision_job
from panelrisk.sources.documents import RULE_CATALOGUE
from panelrisk.sources.outputs import OutputFolder
from tests.books import make_record, table, update, write_book

RULE_CASES = [
    ({}, ""),
    ({"current_balance": -0.01}, "R001"),
    ({"current_balance": 202_000.0}, ""),
    ({"current_balance": 202_000.01}, "R002"),
    (
        {"current_balance": None, "original_balance": None, "origination_month": None},
        "",
    ),
    ({"origination_month": "2024-04"}, "R003"),
    ({"loan_age_months": -1, "origination_month": None}, "R003"),
    ({"days_past_due": 1}, "R004"),
    ({"days_past_due": None}, "R004"),
    ({"current_status": "DPD30", "days_past_due": 59}, ""),
    ({"current_status": "DPD60", "days_past_due": 59}, "R004"),
    ({"current_status": "DPD90", "days_past_due": 89}, "R004"),
    ({"current_status": "DPD90", "days_past_due": None}, ""),
    ({"current_status": "current", "days_past_due": 45}, ""),
    ({"current_status": "PREPAID", "current_balance": 0.01}, ""),
    ({"current_status": "PREPAID", "current_balance": 0.02}, "R005"),
    ({"last_updated_at": "2023-11-30"}, "R006"),
    ({"last_updated_at": "2023-11-30 00:00:01"}, ""),
    ({"last_updated_at": "2024-04-30T00:00:00"}, ""),
    ({"last_updated_at": "2024-04-30T00:00:01"}, "R006"),
    *(
        ({"last_updated_at": timestamp}, "R006")
        for timestamp in (None, "", "2024-02-30", "2024-3-5")
    ),
    ({"last_updated_at": "2024-03-05\n"}, "R006"),
    ({"last_updated_at": "2024-03-05 24:00:00"}, "R006"),
    ({"document_status": "PENDING_REVIEW"}, "R007"),
    ({"document_status": "MISSING_NOTE", "current_balance": -1.0}, "R001,R007"),
]


def reconcile(spark, records, updates):
    loans_df = table(
        spark, "loans", [{"loan_id": f"LN{n}", "interest_rate": 5.0} for n in range(50)]
    )
    source = SecondSource.prepare(table(spark, "servicer_updates", updates), loans_df)
    return source, source.reconcile(table(spark, "loan_months", records))


def score(spark, records, updates):
    _, reconciled_df = reconcile(spark, records, updates)
    panel_df = table(spark, "loan_months", records)
    return trust.score_records(
        panel_df, trust.loan_month_findings(panel_df, reconciled_df)
    )


def test_each_rule_fires_exactly_at_its_boundary(spark):
    records = [
        make_record(f"LN{n}", **overrides)
        for n, (overrides, _) in enumerate(RULE_CASES)
    ]
    panel_df = table(spark, "loan_months", records)
    results = rules.check_rules(with_copies(panel_df)).orderBy("record_id").collect()
    assert [row.rules_fired for row in results] == [
        expected for _, expected in RULE_CASES
    ]


def test_check_rules_applies_custom_rule(spark):
    high_rate_rule = rules.Rule("R009", "medium", "interest_rate > 20")
    panel_df = with_copies(
        table(spark, "loan_months", [make_record(interest_rate=25.0, days_past_due=3)])
    )
    row = rules.check_rules(panel_df, [high_rate_rule, *rules.RULES]).first()
    assert (row.rules_fired, row.rule_violation_score) == ("R004,R009", 5)


def test_dropped_duplicate_lowers_trust_score_of_retained_record(spark):
    records = [make_record(), make_record(current_balance=50_000.0)]
    _, reconciled_df = reconcile(spark, records, [update()])
    scored_df = trust.score_deduplicated_records(
        first_rows(table(spark, "loan_months", records)), reconciled_df
    )
    assert scored_df.select("record_id", "rules_fired", "trust_score").collect() == [
        (0, "R008", 0.39)
    ]


def test_trust_score_of_exactly_one_half_is_in_low_band(spark):
    conflicting_update = update(
        reported_balance=1.0, reported_status=None, reported_interest_rate=5.2
    )
    row = score(spark, [make_record()], [conflicting_update]).first()
    assert (row.trust_score, row.trust_band, row.n_conflicts) == (0.5, "LOW", 1)


def test_trust_scores_and_segment_quality_on_synthetic_portfolio(spark):
    delinquency_path = [("DPD30", 42)] * 3 + [("DPD60", 72)] * 2 + [("DPD90", 120)] * 2
    delinquency_path += [("DEFAULT", 180)] * 5
    injected_errors = {
        (10, 5): {"current_balance": -5000.0},
        (11, 6): {"origination_month": "2025-12"},
        (12, 4): {"days_past_due": 45},
        (13, 7): {"last_updated_at": "2023-01-01T10:00:00"},
        (14, 8): {"document_status": "MISSING_NOTE"},
    }
    records, updates = [], []
    for loan in range(50):
        for month in range(1, 13):
            key = (f"LN{loan}", f"2024-{month:02d}")
            overrides = injected_errors.get((loan, month), {})
            if loan < 5:
                overrides = dict(
                    zip(
                        ("current_status", "days_past_due"), delinquency_path[month - 1]
                    )
                )
            elif loan < 10 and month >= 7:
                overrides = {"current_status": "PREPAID", "current_balance": 0.0}
            records.append(make_record(*key, servicer_name="AB"[loan % 2], **overrides))
            if month % 3 == 1:
                updates.append(
                    update(*key, reported_balance=1.15e5 if 15 <= loan < 20 else 1e5)
                )

    scored_df = score(spark, records, updates)
    counts = dict(scored_df.groupBy("trust_score").count().collect())
    assert counts == {1.0: 545, 0.88: 1, 0.85: 20, 0.75: 20, 0.73: 1, 0.64: 3, 0.6: 10}
    servicer_a, servicer_b = (
        trust.quality_by_segment(scored_df, "servicer_name")
        .orderBy("servicer_name")
        .collect()
    )
    assert servicer_a[1:] == pytest.approx((300, 0.979, 0, 1.0, 8.0), abs=1e-3)
    assert servicer_b[1:] == pytest.approx((300, 0.976, 0, 0.667, 8.667), abs=1e-3)


@pytest.mark.parametrize("n_updates", [MAX_JOINED_UPDATES, 400])
def test_reconciliation_exactly_matches_brute_force_comparison(spark, n_updates):
    rng = random.Random(n_updates)
    balances = [
        0.0,
        0.017,
        -0.02,
        0.04,
        0.5,
        1.0,
        -1.0,
        50.0,
        100.0,
        -250.0,
        123_456.78,
        None,
    ]
    balances += [round(rng.uniform(-3, 3), 3) for _ in range(8)]
    statuses = ["CURRENT"] * 6 + ["DPD30", None]

    def sample_boundary_balance(balance):
        if balance is None:
            return None
        boundary = balance + rng.choice([-0.02, 0.02]) * max(abs(balance), 1)
        return math.nextafter(
            boundary, rng.choice([-math.inf, math.inf]), steps=rng.randrange(4)
        )

    loan_ids = ["LN1", "LN2", "LN_without_origination_record"]
    records = [
        make_record(
            loan_id, current_balance=balance, current_status=rng.choice(statuses)
        )
        for loan_id in loan_ids
        for balance in balances * 2
    ]
    updates = [
        update(
            loan_id,
            reported_balance=sample_boundary_balance(rng.choice(balances)),
            reported_status=rng.choice(statuses),
            reported_interest_rate=rng.choice([5.0, 5.0, 5.1, 4.9, 5.11, None]),
        )
        for loan_id in [*loan_ids, "LN3", None]
        for _ in range(n_updates)
    ]

    def reconcile_brute_force(loan_id):
        rel_diffs, conflicts = [], []
        for panel_row in (row for row in records if row["loan_id"] == loan_id):
            for update_row in (row for row in updates if row["loan_id"] == loan_id):
                current = panel_row["current_balance"]
                reported = update_row["reported_balance"]
                rate = 5.0
                rel_diff = (
                    0
                    if None in (current, reported)
                    else abs(reported - current) / max(abs(current), 1)
                )
                status = panel_row["current_status"]
                if loan_id in ("LN1", "LN2"):
                    rate = update_row["reported_interest_rate"] or 5.0
                rel_diffs.append(rel_diff)
                status_conflict = not status or status != update_row["reported_status"]
                conflicts.append(
                    (rel_diff > 0.02, status_conflict, abs(rate - 5) > 0.1)
                )
        conflict_flags = map(any, zip(*conflicts))
        return (
            loan_id,
            "2024-03",
            len(conflicts),
            sum(map(any, conflicts)),
            *conflict_flags,
            max(rel_diffs),
        )

    source, reconciled_df = reconcile(spark, records, updates)
    assert (source.many is None) == (n_updates == MAX_JOINED_UPDATES)
    assert sorted(reconciled_df.collect()) == [
        reconcile_brute_force(loan_id) for loan_id in loan_ids
    ]


def test_reconciliation_counts_ten_billion_pairs_without_materializing_them(spark):
    base_df = spark.range(10**5).selectExpr(
        "id", "'LN1' AS loan_id", "id % 2 * 9 + id / 1e7 AS x"
    )
    panel_df = base_df.selectExpr(
        "id AS record_id",
        "loan_id",
        "'2024-03' AS reporting_month",
        "x AS current_balance",
        "'CURRENT' AS current_status",
    )
    updates_df = base_df.selectExpr(
        "loan_id",
        "'2024-03' AS update_month",
        "x AS reported_balance",
        "'CURRENT' AS reported_status",
        "5D AS reported_interest_rate",
    )
    row = (
        SecondSource.prepare(updates_df, table(spark, "loans", []))
        .reconcile(panel_df)
        .first()
    )
    assert (row.n_updates, row.n_conflicts) == (10**10, 10**10 // 2)


def read_trust_table(output: OutputFolder):
    return trust_table(output).read().select(trust.TRUST_COLUMNS)


def test_custom_rule_requires_condition():
    with pytest.raises(ValueError, match="R009 no condition"):
        rules.build_catalogue_rules([("R001", "low", None), ("R009", "low", None)])


def test_catalogue_sets_severities_adds_rules_and_can_be_revised(spark, tmp_path):
    def build_catalogue_json(severity: str) -> str:
        custom_rule = {
            "id": "X1",
            "severity": "medium",
            "condition": "interest_rate > 20",
        }
        return json.dumps(
            {"rules": [{"id": "R001", "severity": severity}, custom_rule]}
        )

    records = [
        make_record(current_balance=-1.0),
        make_record("LN2", interest_rate=25.0),
        make_record("LN3"),
    ]
    documents = [
        {"file_name": RULE_CATALOGUE, "file_text": build_catalogue_json("low")}
    ]
    book = write_book(spark, tmp_path, loan_months=records, pack_documents=documents)
    scores_df = (
        record_trust_scores(spark, book)
        .sort("record_id")
        .select("rules_fired", "trust_score")
    )
    assert scores_df.collect() == [("R001", 0.88), ("X1", 0.76), ("", 1.0)]
    summary_df = rule_violation_summary(spark, book).select("rule_id", "violations")
    assert sorted(summary_df.collect()) == [("R001", 1), ("X1", 1)]

    revised_path = tmp_path / "revised.json"
    output = OutputFolder(spark, tmp_path / "out")
    revised_path.write_text(build_catalogue_json("high"))
    added_rules = [
        rules.Rule("X2", "low", "loan_id = 'LN3'"),
        rules.Rule("X3", "low", "false"),
    ]
    rescored_df = rule_revision_job(
        spark, book, output.path, catalogue=str(revised_path), added_rules=added_rules
    )
    comparison_df = rescored_df.sort("record_id").select(
        "rules_fired", "old_trust_score", "trust_score"
    )
    assert comparison_df.collect() == [
        ("R001", 0.88, 0.64),
        ("X1", 0.76, 0.76),
        ("X2", 1.0, 0.88),
    ]
    report_df = output.read_report(
        "revised_rule_violations", "rule_id string, s string, n long"
    )
    expected = [
        ("R001", "high", 1),
        ("X1", "medium", 1),
        ("X2", "low", 1),
        ("X3", "low", 0),
    ]
    assert sorted(report_df.collect()) == expected

    revised_path.write_text(build_catalogue_json("dire"))
    with pytest.raises(ValueError, match="unknown severity 'dire'"):
        rule_revision_job(spark, book, catalogue=str(revised_path))
