-- uses: first_rows
SELECT loan_id, reporting_month, record_id, current_status, days_past_due, current_balance,
       servicer_name
FROM first_rows
WHERE reporting_month > '2025-06'
QUALIFY reporting_month = max(reporting_month) OVER (PARTITION BY loan_id)
