-- uses: loan_state_projection, cohort_loans
SELECT scenario, segment, segment_value, count(*) AS n_loans, avg(p_default) AS cum_default_12m,
       avg(p_prepaid) AS cum_prepay_12m
FROM (SELECT *, origination_month[:4] AS vintage
      FROM loan_state_projection JOIN cohort_loans USING (loan_id))
UNPIVOT (segment_value FOR segment IN (credit_score_band, state, servicer_name, vintage))
GROUP BY ALL
