-- uses: first_rows
SELECT loan_id, reporting_month, record_id, n_copies, current_balance, current_status,
       days_past_due, servicer_name, document_status
FROM first_rows
