-- Each non-null label of a loan-month's first row, and the month in which its horizon ends.
-- uses: first_rows
WITH stacked AS (
    SELECT record_id, loan_id, reporting_month,
           unnest(['delinq_3m', 'delinq_6m', 'default_12m', 'prepay_12m']) AS target,
           unnest([3, 6, 12, 12]) AS horizon,
           unnest([next_3m_delinquency_flag, next_6m_delinquency_flag, next_12m_default_flag,
                   next_12m_prepayment_flag]) AS label
    FROM first_rows
)
SELECT *, strftime((reporting_month || '-01')::date + to_months(horizon), '%Y-%m') AS known_in
FROM stacked
WHERE label IS NOT NULL
