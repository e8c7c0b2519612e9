"""Checks and analyses over each loan's full history, which row-level rules cannot express.

All functions expect one row per loan-month, as returned by `records.first_rows`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.domain import CLOSED_STATES, TARGETS
from panelrisk.functions.dates import to_month_index
from panelrisk.functions.literals import texts
from panelrisk.functions.numeric import percent_where
from panelrisk.operators.features import with_forward_labels
from panelrisk.operators.splits import label_observed_sql
from panelrisk.settings import Calendar

_LOAN_WINDOW = "PARTITION BY loan_id ORDER BY reporting_month"
_CLOSED = f"(current_status IN ({texts(CLOSED_STATES)})) IS TRUE"
_CLOSED_BEFORE = f"""coalesce(bool_or({_CLOSED}) OVER ({_LOAN_WINDOW}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS closed_before"""


def check_reporting_continuity(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Count reporting gaps, open loans no longer reported, and post-closure records per servicer.

    A gap or dropped loan is attributed to the servicer that reported the last row before it.
    """
    history_df = df.withColumn(
        "month_no", to_month_index("reporting_month")
    ).selectExpr(
        "*",
        f"lead(month_no) OVER ({_LOAN_WINDOW}) - month_no - 1 AS skipped",
        _CLOSED_BEFORE,
    )
    is_dropped = f"""skipped IS NULL AND reporting_month < '{calendar.observed_end}'
                   AND NOT closed_before AND NOT {_CLOSED}"""
    return (
        history_df.filter("servicer_name IS NOT NULL")
        .groupBy("servicer_name")
        .agg(
            F.expr("count(*) AS n_loan_months"),
            F.expr("count_if(skipped > 0) AS n_gaps"),
            F.expr("coalesce(sum(skipped), 0) AS n_months_skipped"),
            F.expr(f"count_if({is_dropped}) AS n_vanished"),
            F.expr("count_if(closed_before) AS n_after_closing"),
        )
    )


def label_agreement(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare stored labels with those derived from each loan's later rows, per target."""
    stack_args = ", ".join(
        f"'{t.name}', IF({label_observed_sql(t, calendar.observed_end)}, {t.label}, NULL), {t.name}"
        for t in TARGETS
    )
    return (
        with_forward_labels(df)
        .selectExpr(f"stack({len(TARGETS)}, {stack_args}) AS (target, stored, derived)")
        .filter("stored IS NOT NULL")
        .groupBy("target")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(stored = 1 AND derived = 1) AS n_both"),
            F.expr("count_if(stored > derived) AS n_stored_only"),
            F.expr("count_if(stored < derived) AS n_derived_only"),
            percent_where("stored = derived").alias("agreement_pct"),
        )
    )


def vintage_curves(df: DataFrame, loans: DataFrame) -> DataFrame:
    """Estimate cumulative default and prepayment rates by vintage and loan age.

    The events are treated as competing risks (Aalen-Johansen). A loan is at risk only at the ages
    at which it was reported, up to its first closed status, so late entry and censoring do not
    dilute the rates. Age is derived from the origination record because panel ages are unreliable.
    """
    originations = loans.select(
        "loan_id", "vintage", to_month_index("origination_month").alias("made_in")
    )
    event_counts = (
        df.selectExpr("loan_id", "reporting_month", "current_status", _CLOSED_BEFORE)
        .join(originations, "loan_id")
        .withColumn("age_months", to_month_index("reporting_month") - F.col("made_in"))
        .filter("NOT closed_before AND age_months >= 0 AND vintage IS NOT NULL")
        .groupBy("vintage", "age_months")
        .agg(
            F.expr("count(*) AS n_at_risk"),
            F.expr("count_if(current_status = 'DEFAULT') AS n_default"),
            F.expr("count_if(current_status = 'PREPAID') AS n_prepay"),
        )
    )
    age_window = Window.partitionBy("vintage").orderBy("age_months")
    survival_product = F.product(F.expr("1 - (n_default + n_prepay) / n_at_risk"))
    survival = survival_product.over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return event_counts.withColumn("survival", F.coalesce(survival, F.lit(1.0))).select(
        *event_counts.columns,
        *(
            F.expr(f"sum(survival * n_{event} / n_at_risk)")
            .over(age_window)
            .alias(f"cum_{event}")
            for event in ("default", "prepay")
        ),
    )
