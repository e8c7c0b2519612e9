-- uses: record_rule_checks, source_reconciliation
WITH joined AS (
    SELECT c.*, coalesce(n_conflicts, 0) AS n_conflicts,
           coalesce(balance_conflict, false) AS balance_conflict,
           coalesce(status_conflict, false) AS status_conflict,
           coalesce(rate_conflict, false) AS rate_conflict
    FROM record_rule_checks c LEFT JOIN source_reconciliation USING (loan_id, reporting_month)
)
SELECT record_id, loan_id, reporting_month,
       round(greatest(1 - 0.12 * rule_violation_score - 0.25 * balance_conflict::int
                        - 0.15 * status_conflict::int - 0.10 * rate_conflict::int
                        - 0.025 * greatest(least(stale_months, 6), 0), 0), 4) AS trust_score,
       CASE WHEN trust_score > 0.8 THEN 'HIGH' WHEN trust_score > 0.5 THEN 'MEDIUM' ELSE 'LOW' END
           AS trust_band,
       rule_violation_score, n_rules_fired, rules_fired, n_conflicts, balance_conflict,
       status_conflict, rate_conflict
FROM joined
