WITH pairs AS (
    SELECT p.loan_id, p.reporting_month,
           abs(reported_balance - current_balance) / greatest(abs(current_balance), 1) AS gap,
           coalesce(gap > 0.02, false) AS on_balance,
           coalesce(reported_status != current_status, true) AS on_status,
           coalesce(abs(reported_interest_rate - l.interest_rate) > 0.10, false) AS on_rate
    FROM servicer_updates u
    JOIN loan_months p ON p.loan_id = u.loan_id AND p.reporting_month = u.update_month
    LEFT JOIN loans l ON l.loan_id = u.loan_id
)
SELECT loan_id, reporting_month, count(*) AS n_updates,
       count(*) FILTER (on_balance OR on_status OR on_rate) AS n_conflicts,
       bool_or(on_balance) AS balance_conflict, bool_or(on_status) AS status_conflict,
       bool_or(on_rate) AS rate_conflict, max(gap) AS max_balance_rel_diff
FROM pairs
GROUP BY ALL
