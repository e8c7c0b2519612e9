"""Point-in-time model features and forward-looking labels.

The `with_` functions expect one row per loan-month, as returned by `records.first_rows`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.domain import (
    CLOSED_STATES,
    DELINQUENT_STATES,
    KEY_COLUMNS,
    STATES,
    TARGETS,
)
from panelrisk.functions.dates import ALL_MONTHS, MAX_MONTHS, MonthRange, to_month_index
from panelrisk.functions.literals import texts
from panelrisk.functions.numeric import clip
from panelrisk.operators.records import collect_months
from panelrisk.runtime import collect_bounded, create_small_dataframe

SNAPSHOT_FEATURES = (
    "interest_rate",
    "log_original_balance",
    "loan_age_months",
    "pct_term_elapsed",
    "balance_ratio",
    "days_past_due",
    "modification_flag",
    "status_ord",
    "is_delinq_now",
)
RATE_FEATURES = ("rate_spread_vs_month", "refi_incentive", "refi_incentive_pos")
HISTORY_FEATURES = (
    "n_delinq_last_6m",
    "n_delinq_last_12m",
    "ever_delinquent",
    "prev_status_ord",
    "status_worsened",
)
TEXT_FEATURES = (
    "credit_score_band",
    "ltv_band",
    "dti_band",
    "state",
    "loan_purpose",
    "occupancy_type",
    "property_type",
    "servicer_name",
    "current_status",
    "document_status",
    "source_system",
)
TRUST_FEATURES = ("trust_score", "n_rules_fired", "n_conflicts")

# Allowlist of model inputs, so that keys and labels cannot leak into the features.
FEATURES = (
    *SNAPSHOT_FEATURES,
    *RATE_FEATURES,
    *HISTORY_FEATURES,
    *TEXT_FEATURES,
    *TRUST_FEATURES,
)

_STATUS_ORDINAL = (
    "CASE current_status "
    + " ".join(f"WHEN '{state}' THEN {ordinal}" for ordinal, state in enumerate(STATES))
    + " ELSE 0 END"
)
_DELINQUENT = f"IF(current_status IN ({texts(DELINQUENT_STATES)}), 1, 0)"
_LOAN_WINDOW = "PARTITION BY loan_id ORDER BY reporting_month"

# Event indicator for each target: 1 in the month the event occurs, otherwise 0.
_TARGET_EVENTS = {
    "delinq_3m": _DELINQUENT,
    "delinq_6m": _DELINQUENT,
    "default_12m": "IF(default_flag = 1, 1, 0)",
    "prepay_12m": "IF(prepayment_flag = 1, 1, 0)",
}


def with_snapshot_features(df: DataFrame) -> DataFrame:
    """Add current-month features, clipped so that data entry errors cannot dominate a model.

    `loan_age_months` and `days_past_due` are overwritten with their clipped values, so run the
    validation rules first. The raw `days_past_due` is kept as `days_as_reported` for display.
    """
    return df.withColumns(
        {
            "loan_age_months": clip(F.col("loan_age_months"), 0),
            "days_past_due": clip(F.col("days_past_due"), 0, 360),
            "days_as_reported": F.col("days_past_due"),
        }
    ).withColumns(
        {
            "log_original_balance": F.log(clip(F.col("original_balance"), 1.0)),
            "pct_term_elapsed": F.col("loan_age_months")
            / clip(F.expr("bigint(loan_age_months) + remaining_term_months"), 1),
            "balance_ratio": clip(
                F.try_divide("current_balance", "original_balance"), 0.0, 2.0
            ),
            "status_ord": F.expr(_STATUS_ORDINAL),
            "is_delinq_now": F.expr(_DELINQUENT),
        }
    )


def with_history_features(df: DataFrame, calendar_months: bool = False) -> DataFrame:
    """Add delinquency history features from the loan's prior months.

    The trailing counts use a row-based window, so reporting gaps extend the lookback period. Set
    `calendar_months` to use a range-based window over calendar months instead.
    """
    range_window = "PARTITION BY loan_id ORDER BY _month_no RANGE"
    frame = range_window if calendar_months else f"{_LOAN_WINDOW} ROWS"
    prev_ordinal = f"lag(_ordinal, 1, 0) OVER ({_LOAN_WINDOW})"
    encoded_df = df.withColumns(
        {
            "_ordinal": F.expr(_STATUS_ORDINAL),
            "_late": F.expr(_DELINQUENT),
            "_month_no": to_month_index("reporting_month"),
        }
    )
    return encoded_df.selectExpr(
        "*",
        *(
            f"""int(coalesce(sum(_late) OVER ({frame} BETWEEN {months} PRECEDING AND 1 PRECEDING),
                             0)) AS n_delinq_last_{months}m"""
            for months in (6, 12)
        ),
        f"""coalesce(max(_late) OVER ({_LOAN_WINDOW}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever_delinquent""",
        f"{prev_ordinal} AS prev_status_ord",
        f"int(_ordinal > {prev_ordinal}) AS status_worsened",
    ).drop("_ordinal", "_late", "_month_no")


def monthly_rates(panel: DataFrame, look_ahead: bool = True) -> DataFrame:
    """Compute monthly `mean_rate` (all loans) and `market_rate` (new loans) from the raw panel.

    Only the first record of each loan-month is used. The market rate is forward-filled for months
    with no new loans. Months before the first available rate are backfilled if `look_ahead` is
    set, and stay null otherwise.
    """
    return _with_market_rate(_aggregate_monthly_rates(panel), look_ahead)


def _aggregate_monthly_rates(panel: DataFrame) -> DataFrame:
    # Two values per loan-month fit a hash aggregate, which avoids the sort in `first_rows`.
    deduplicated_df = panel.groupBy(KEY_COLUMNS).agg(
        F.expr("min_by(interest_rate, record_id) AS rate"),
        F.expr("min_by(loan_age_months = 0, record_id) AS is_new"),
    )
    return deduplicated_df.groupBy("reporting_month").agg(
        F.expr("avg(rate) AS mean_rate"),
        F.expr("avg(IF(is_new, rate, NULL)) AS new_rate"),
    )


def _with_market_rate(rates: DataFrame, look_ahead: bool) -> DataFrame:
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy("reporting_month")
    expanding_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    market_rate = F.last("new_rate", ignorenulls=True).over(expanding_window)
    if look_ahead:
        market_rate = F.coalesce(
            market_rate, F.first("new_rate", ignorenulls=True).over(full_window)
        )
    return rates.select(
        "reporting_month", "mean_rate", market_rate.alias("market_rate")
    )


def monthly_rates_for_months(panel: DataFrame, months: MonthRange) -> DataFrame:
    """Compute `monthly_rates` for `months`, reading other months only as needed to fill gaps.

    Only months with an age-0 record can supply a market rate. A candidate has none if no such
    record is a first record with a rate; the search then retries with twice as many nearby months.
    """
    if months == ALL_MONTHS:
        return monthly_rates(panel)
    candidates = sorted(
        collect_months(panel.filter("loan_age_months = 0").filter(~months.condition))
    )
    earlier = [month for month in candidates if month < (months.first or "")]
    search_order = [*reversed(earlier), *candidates[len(earlier) :]]
    n_tried = 1
    while True:
        month_filter = months.condition | F.col("reporting_month").isin(
            search_order[:n_tried]
        )
        rates = collect_bounded(
            _aggregate_monthly_rates(panel.filter(month_filter)),
            MAX_MONTHS,
            "the calendar",
        )
        months_with_rate = {
            month for month, _, new_rate in rates if new_rate is not None
        }
        fill_sources = (
            months_with_rate & set(earlier)
            if n_tried < len(earlier)
            else months_with_rate
        )
        if fill_sources or n_tried >= len(search_order):
            schema = "reporting_month string, mean_rate double, new_rate double"
            rates_df = create_small_dataframe(panel.sparkSession, rates, schema)
            return _with_market_rate(rates_df, look_ahead=True).filter(months.condition)
        n_tried *= 2


def with_rate_features(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add rate spread and refinance incentive features from `monthly_rates` (one row per month)."""
    incentive = F.expr("interest_rate - market_rate")
    return df.join(F.broadcast(rates), "reporting_month", "left").withColumns(
        {
            "rate_spread_vs_month": F.expr("interest_rate - mean_rate"),
            "refi_incentive": incentive,
            "refi_incentive_pos": clip(incentive, 0.0),
        }
    )


def with_forward_labels(df: DataFrame) -> DataFrame:
    """Add one label column per target and `following_state`, derived from the loan's later rows."""
    return df.selectExpr(
        "*",
        *(
            f"""coalesce(max({_TARGET_EVENTS[target.name]}) OVER ({_LOAN_WINDOW}
                    ROWS BETWEEN 1 FOLLOWING AND {target.horizon} FOLLOWING), 0) AS {target.name}"""
            for target in TARGETS
        ),
        f"""IF(current_status IN ({texts(CLOSED_STATES)}), current_status,
               lead(current_status) OVER ({_LOAN_WINDOW})) AS following_state""",
    )
