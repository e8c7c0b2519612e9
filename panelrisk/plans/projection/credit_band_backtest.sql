-- uses: projected_paths, cohort_outcomes
SELECT credit_score_band, month_ahead, count(DISTINCT loan_id) AS n_cohort,
       avg(p) FILTER (state = 'DEFAULT') AS cum_default_model,
       avg(p) FILTER (state = 'PREPAID') AS cum_prepay_model,
       avg(defaulted) FILTER (followed) AS cum_default_observed,
       avg(prepaid) FILTER (followed) AS cum_prepay_observed
FROM projected_paths JOIN cohort_outcomes USING (loan_id, month_ahead)
WHERE scenario = '' AND credit_score_band IS NOT NULL
GROUP BY ALL
