-- uses: first_rows
WITH new_loans AS (
    SELECT reporting_month AS month, avg(interest_rate) AS rate
    FROM first_rows
    WHERE loan_age_months = 0 AND interest_rate IS NOT NULL
    GROUP BY month
), months AS (
    SELECT reporting_month, avg(interest_rate) AS mean_rate,
           coalesce((SELECT arg_max(rate, month) FROM new_loans WHERE month <= reporting_month),
                    (SELECT arg_min(rate, month) FROM new_loans)) AS market_rate
    FROM first_rows
    GROUP BY reporting_month
)
SELECT loan_id, reporting_month, market_rate, interest_rate - mean_rate AS rate_spread_vs_month,
       interest_rate - market_rate AS refi_incentive,
       if(refi_incentive < 0, 0, refi_incentive) AS refi_incentive_pos
FROM first_rows JOIN months USING (reporting_month)
