-- One row per loan-month and feature, as a `number` or a `text`, plus an intercept of 1.
-- uses: feature_matrix
SELECT loan_id, reporting_month, feature, true AS is_number, number, NULL AS text
FROM (SELECT *, 1 AS intercept FROM feature_matrix)
UNPIVOT INCLUDE NULLS (number FOR feature IN (intercept, interest_rate, log_original_balance,
    loan_age_months, pct_term_elapsed, balance_ratio, days_past_due, modification_flag, status_ord,
    is_delinq_now, rate_spread_vs_month, refi_incentive, refi_incentive_pos, n_delinq_last_6m,
    n_delinq_last_12m, ever_delinquent, prev_status_ord, status_worsened, trust_score,
    n_rules_fired, n_conflicts))
UNION ALL
SELECT loan_id, reporting_month, feature, false, NULL, text
FROM feature_matrix
UNPIVOT INCLUDE NULLS (text FOR feature IN (credit_score_band, ltv_band, dti_band, state,
    loan_purpose, occupancy_type, property_type, servicer_name, current_status, document_status,
    source_system))
