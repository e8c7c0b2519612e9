-- What was known of each cohort loan after each of twelve months.
-- uses: cohort_loans, first_rows
WITH later AS (
    SELECT *, date_diff('month', DATE '2024-07-01', (reporting_month || '-01')::date) AS ahead
    FROM first_rows
    WHERE reporting_month BETWEEN '2024-08' AND '2025-07'
)
SELECT c.loan_id, c.credit_score_band, step::int AS month_ahead, count(ahead) > 0 AS followed,
       bool_or(ahead = step) AS reporting,
       max(if(ahead <= step AND later.default_flag = 1, 1, 0)) AS defaulted,
       max(if(ahead <= step AND later.prepayment_flag = 1, 1, 0)) AS prepaid
FROM cohort_loans c LEFT JOIN later USING (loan_id), range(1, 13) steps(step)
GROUP BY ALL
