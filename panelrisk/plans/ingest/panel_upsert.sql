-- uses: first_rows, tape_ingest
WITH changes AS (
    SELECT * FROM tape_ingest
    QUALIFY row_number() OVER (PARTITION BY loan_id, reporting_month
                               ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT loan_id, reporting_month, if(p.record_id IS NULL, 'INSERTED', 'UPDATED') AS change_type,
       c.file_name AS source_file, c.current_balance, c.current_status, c.days_past_due,
       c.servicer_name, c.last_updated_at, p.next_state
FROM changes c LEFT JOIN first_rows p USING (loan_id, reporting_month)
UNION ALL
SELECT loan_id, reporting_month, 'KEPT', NULL, current_balance, current_status, days_past_due,
       servicer_name, last_updated_at, next_state
FROM first_rows ANTI JOIN changes USING (loan_id, reporting_month)
