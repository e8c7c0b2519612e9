-- uses: record_trust_scores, record_rule_checks, readable_times
WITH old_pairs AS (
    SELECT p.loan_id, p.reporting_month,
           abs(reported_balance - current_balance) / greatest(abs(current_balance), 1) > 0.02
               AS on_balance,
           coalesce(reported_status != current_status, true) AS on_status,
           abs(reported_interest_rate - l.interest_rate) > 0.10 AS on_rate
    FROM servicer_updates u
    JOIN readable_times ON text = update_timestamp AND moment < '2025-07-01'
    JOIN loan_months p ON p.loan_id = u.loan_id AND p.reporting_month = u.update_month
    LEFT JOIN loans l ON l.loan_id = u.loan_id
), old_conflicts AS (
    SELECT loan_id, reporting_month, count(*) FILTER (on_balance OR on_status OR on_rate) AS n,
           if(bool_or(on_balance), 0.25, 0) + if(bool_or(on_status), 0.15, 0)
               + if(bool_or(on_rate), 0.10, 0) AS penalty
    FROM old_pairs
    GROUP BY ALL
), old_scores AS (
    SELECT record_id, coalesce(n, 0) AS old_n_conflicts,
           round(greatest(1 - 0.12 * rule_violation_score - coalesce(penalty, 0)
                            - 0.025 * greatest(least(stale_months, 6), 0), 0), 4) AS old_trust_score
    FROM record_rule_checks LEFT JOIN old_conflicts USING (loan_id, reporting_month)
    WHERE reporting_month <= '2025-06'
)
SELECT record_id, loan_id, reporting_month,
       if(reporting_month > '2025-06', 'INSERTED', 'UPDATED') AS change_type,
       old_trust_score, old_n_conflicts, trust_score, trust_band, n_conflicts
FROM record_trust_scores LEFT JOIN old_scores USING (record_id)
WHERE change_type = 'INSERTED' OR trust_score != old_trust_score OR n_conflicts != old_n_conflicts
