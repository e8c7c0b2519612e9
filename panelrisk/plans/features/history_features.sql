-- uses: snapshot_features
SELECT loan_id, reporting_month,
       (sum(is_delinq_now) OVER (loan ROWS 6 PRECEDING) - is_delinq_now)::int AS n_delinq_last_6m,
       (sum(is_delinq_now) OVER (loan ROWS 12 PRECEDING) - is_delinq_now)::int AS n_delinq_last_12m,
       (sum(is_delinq_now) OVER loan > is_delinq_now)::int AS ever_delinquent,
       coalesce(lag(status_ord) OVER loan, 0) AS prev_status_ord,
       (status_ord > prev_status_ord)::int AS status_worsened
FROM snapshot_features
WINDOW loan AS (PARTITION BY loan_id ORDER BY reporting_month)
