-- uses: projected_paths
SELECT scenario, month_ahead, count(DISTINCT loan_id) AS n_loans,
       avg(p) FILTER (state = 'DEFAULT') AS cum_default,
       avg(p) FILTER (state = 'PREPAID') AS cum_prepay,
       sum(p) FILTER (state LIKE 'DPD%') / n_loans AS delinquent_share
FROM projected_paths
WHERE scenario != ''
GROUP BY scenario, month_ahead
