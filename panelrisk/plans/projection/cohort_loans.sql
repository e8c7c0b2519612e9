-- The first rows of the held-out loans that are live in the cohort month.
-- uses: first_rows, loan_time_split
SELECT first_rows.*
FROM first_rows JOIN loan_time_split USING (loan_id, reporting_month)
WHERE reporting_month = '2024-07' AND loan_group = 'val'
  AND current_status IN ('CURRENT', 'DPD30', 'DPD60', 'DPD90')
