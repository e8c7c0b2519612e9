-- uses: first_rows
WITH bounded AS (
    SELECT *, if(loan_age_months < 0, 0, loan_age_months) AS age,
           current_balance / nullif(original_balance, 0) AS ratio
    FROM first_rows
)
SELECT loan_id, reporting_month, interest_rate,
       ln(if(original_balance < 1, 1, original_balance)) AS log_original_balance,
       age AS loan_age_months,
       if(remaining_term_months IS NULL, NULL,
          age / greatest(age::bigint + remaining_term_months, 1)) AS pct_term_elapsed,
       if(ratio < 0, 0, if(ratio > 2, 2, ratio)) AS balance_ratio,
       if(days_past_due < 0, 0, if(days_past_due > 360, 360, days_past_due)) AS days_past_due,
       modification_flag,
       coalesce(list_position(['DPD30', 'DPD60', 'DPD90', 'DEFAULT', 'PREPAID'], current_status), 0)
           AS status_ord,
       (status_ord BETWEEN 1 AND 3)::int AS is_delinq_now
FROM bounded
