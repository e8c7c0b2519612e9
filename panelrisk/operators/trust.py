"""The trust score: a record-level data quality score from 0 to 1.

It is computed once from rule violations, source conflicts and staleness, then used in model
features, prediction interval widths and the routing of records to manual review.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.domain import KEY_COLUMNS
from panelrisk.functions.literals import double
from panelrisk.functions.numeric import percent_where, round_to
from panelrisk.operators.ranking import with_row_number
from panelrisk.operators.reconciliation import CONFLICT_COLUMNS, comparison_aggregates
from panelrisk.operators.records import join_partitioned_by_loan, join_loan_months
from panelrisk.operators.rules import RULES, Rule, check_rules
from panelrisk.operators.skew import HotKeys
from panelrisk.runtime import materialize
from panelrisk.settings import TrustPenalties

TRUST_COLUMNS = [
    "record_id",
    *KEY_COLUMNS,
    "trust_score",
    "trust_band",
    "rule_violation_score",
    "n_rules_fired",
    "rules_fired",
    "n_conflicts",
    *CONFLICT_COLUMNS,
]
# Matches the `loan_month_findings` rows that affect the trust score.
HAS_DEFECT = "n_copies > 1 OR n_conflicts > 0"


def trust_band() -> Column:
    """Bucket `trust_score` into LOW (<= 0.5), MEDIUM (<= 0.8) or HIGH."""
    return F.expr("""CASE WHEN trust_score <= 0.5D THEN 'LOW'
                WHEN trust_score <= 0.8D THEN 'MEDIUM'
                ELSE 'HIGH' END""")


def loan_month_findings(panel: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return `n_copies` and reconciliation results for loan-months with duplicates or updates.

    Both are computed in a single aggregation by loan-month. `comparisons` is the output of either
    `SecondSource.reconcile` or `SecondSource.compare`.
    """
    rows = panel.selectExpr(*KEY_COLUMNS, "1L AS n_copies").unionByName(
        comparisons, allowMissingColumns=True
    )
    totals = rows.groupBy(KEY_COLUMNS).agg(
        F.sum("n_copies").alias("n_copies"), *comparison_aggregates()
    )
    return totals.filter("n_copies > 1 OR n_updates > 0").drop("max_balance_rel_diff")


def score_records(
    panel: DataFrame,
    findings: DataFrame,
    penalties: TrustPenalties = TrustPenalties(),
    rules: Sequence[Rule] = RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add TRUST_COLUMNS to all raw records, including duplicates, using `loan_month_findings`."""
    defects = findings.filter(HAS_DEFECT).drop("n_updates")
    records = join_loan_months(panel, defects, "left", hot)
    return score_reconciled_records(records.fillna(1, ["n_copies"]), penalties, rules)


def score_deduplicated_records(
    rows: DataFrame,
    reconciliation: DataFrame,
    penalties: TrustPenalties = TrustPenalties(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add TRUST_COLUMNS to the output of `first_rows`. Dropped duplicates still affect scores."""
    return score_reconciled_records(
        join_partitioned_by_loan(rows, _select_conflicts(reconciliation)),
        penalties,
        rules,
    )


def quality_by_segment(scored: DataFrame, segment: str) -> DataFrame:
    """Aggregate data quality metrics for each non-null value of `segment`."""
    return (
        scored.filter(f"{segment} IS NOT NULL")
        .groupBy(segment)
        .agg(
            F.count("*").alias("n_records"),
            F.avg("trust_score").alias("mean_trust"),
            percent_where("trust_band = 'LOW'").alias("pct_low_trust"),
            percent_where("n_rules_fired > 0").alias("pct_any_rule"),
            percent_where("n_conflicts > 0").alias("pct_source_conflict"),
        )
    )


def monthly_quality(scored: DataFrame) -> DataFrame:
    """Return the mean trust score and percentage of LOW records per month.

    Late-arriving records count towards their own reporting month.
    """
    return quality_by_segment(scored, "reporting_month").drop(
        "pct_any_rule", "pct_source_conflict"
    )


def rank_low_trust_loans(latest: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Rank loans with a trust score below `threshold`, lowest first.

    If none qualify, return the lowest-scoring loan.
    """
    order = ["trust_score", "loan_id"]
    latest = materialize(latest)
    is_low_trust = F.col("trust_score") < threshold
    fallback = latest.orderBy(order).limit(1).filter(~is_low_trust)
    return with_row_number(latest.filter(is_low_trust).unionByName(fallback), order)


def diff_trust_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserted and deleted records, and any whose trust score or conflict count changed."""
    old = before.select(
        "record_id", F.struct(*KEY_COLUMNS, "trust_score", "n_conflicts").alias("old")
    )
    return (
        after.join(old, "record_id", "full")
        .filter(
            "NOT (trust_score <=> old.trust_score AND n_conflicts <=> old.n_conflicts)"
        )
        .selectExpr(
            "record_id",
            *(f"coalesce({name}, old.{name}) AS {name}" for name in KEY_COLUMNS),
            """CASE WHEN old IS NULL THEN 'INSERTED' WHEN trust_score IS NULL THEN 'DELETED'
                    ELSE 'UPDATED' END AS change_type""",
            "old.trust_score AS old_trust_score",
            "old.n_conflicts AS old_n_conflicts",
            "trust_score",
            "trust_band",
            "n_conflicts",
        )
    )


def _select_conflicts(reconciliation: DataFrame) -> DataFrame:
    return reconciliation.filter("n_conflicts > 0").select(
        *KEY_COLUMNS, "n_conflicts", *CONFLICT_COLUMNS
    )


def score_reconciled_records(
    records: DataFrame, penalties: TrustPenalties, rules: Sequence[Rule]
) -> DataFrame:
    """Add TRUST_COLUMNS to records that already have `n_copies` and nullable conflict columns."""
    conflict_defaults = {"n_conflicts": "0", **dict.fromkeys(CONFLICT_COLUMNS, "false")}
    records = records.withColumns(
        {
            name: F.expr(f"coalesce({name}, {value})")
            for name, value in conflict_defaults.items()
        }
    )
    max_stale = double(penalties.max_stale_months)
    raw_score_sql = f"""
        1 - {double(penalties.rule_point)} * rule_violation_score
          - {double(penalties.balance_conflict)} * int(balance_conflict)
          - {double(penalties.status_conflict)} * int(status_conflict)
          - {double(penalties.rate_conflict)} * int(rate_conflict)
          - {double(penalties.stale_month)}
            * least(greatest(coalesce(stale_months, {max_stale}), 0D), {max_stale})"""
    return (
        check_rules(records, rules)
        .withColumn(
            "trust_score",
            round_to(F.expr(f"least(greatest({raw_score_sql}, 0D), 1D)"), 4),
        )
        .withColumn("trust_band", trust_band())
    )
