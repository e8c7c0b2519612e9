-- uses: feature_matrix, loan_time_split
WITH cells AS (
    SELECT loan_id, reporting_month, split, feature, value
    FROM (FROM feature_matrix JOIN loan_time_split USING (loan_id, reporting_month))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (interest_rate, loan_age_months, balance_ratio,
        days_past_due, status_ord, n_delinq_last_12m, rate_spread_vs_month, trust_score))
), scales AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT *, (value - mean) / spread AS z FROM cells LEFT JOIN scales USING (feature)
)
SELECT loan_id, reporting_month, split,
       max(z) FILTER (feature = 'interest_rate') AS z_interest_rate,
       max(z) FILTER (feature = 'loan_age_months') AS z_loan_age_months,
       max(z) FILTER (feature = 'balance_ratio') AS z_balance_ratio,
       max(z) FILTER (feature = 'days_past_due') AS z_days_past_due,
       max(z) FILTER (feature = 'status_ord') AS z_status_ord,
       max(z) FILTER (feature = 'n_delinq_last_12m') AS z_n_delinq_last_12m,
       max(z) FILTER (feature = 'rate_spread_vs_month') AS z_rate_spread_vs_month,
       max(z) FILTER (feature = 'trust_score') AS z_trust_score
FROM scaled
GROUP BY ALL
