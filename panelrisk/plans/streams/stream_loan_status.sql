-- uses: first_rows, history_features
SELECT loan_id, reporting_month, record_id, current_status, days_past_due, current_balance,
       count(*) OVER loan AS n_months, n_delinq_last_12m, ever_delinquent
FROM first_rows JOIN history_features USING (loan_id, reporting_month)
WINDOW loan AS (PARTITION BY loan_id)
QUALIFY reporting_month = max(reporting_month) OVER loan
