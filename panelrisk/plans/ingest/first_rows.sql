-- The record of each loan-month that arrived first, and how many copies there are.
SELECT *, count(*) OVER (PARTITION BY loan_id, reporting_month) AS n_copies
FROM loan_months
QUALIFY record_id = min(record_id) OVER (PARTITION BY loan_id, reporting_month)
