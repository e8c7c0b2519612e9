-- uses: record_rule_checks, record_trust_scores, rule_catalogue
WITH weights AS (
    SELECT id, CASE WHEN id = 'R007' THEN 3 WHEN id = 'R008' THEN 1
                    ELSE list_position(['low', 'medium', 'high'], severity) END AS weight
    FROM rule_catalogue
    UNION ALL SELECT 'R009', 2
), fired AS (
    SELECT record_id, stale_months, concat_ws(',', nullif(rules_fired, ''),
               CASE WHEN current_status IN ('CURRENT', 'DPD30', 'DPD60', 'DPD90', 'DEFAULT',
                                            'PREPAID') THEN NULL ELSE 'R009' END) AS ids
    FROM record_rule_checks JOIN loan_months USING (record_id)
), weighed AS (
    SELECT record_id, stale_months, ids, coalesce(sum(weight), 0)::int AS points
    FROM fired LEFT JOIN weights ON contains(ids, id)
    GROUP BY ALL
), rescored AS (
    SELECT *, round(greatest(1 - 0.12 * points - 0.25 * balance_conflict::int
                               - 0.15 * status_conflict::int - 0.10 * rate_conflict::int
                               - 0.025 * greatest(least(stale_months, 6), 0), 0), 4) AS trust
    FROM weighed JOIN record_trust_scores USING (record_id)
)
SELECT record_id, loan_id, reporting_month, ids AS rules_fired, points AS rule_violation_score,
       trust AS trust_score,
       CASE WHEN trust > 0.8 THEN 'HIGH' WHEN trust > 0.5 THEN 'MEDIUM' ELSE 'LOW' END
           AS trust_band,
       rescored.rule_violation_score AS old_rule_violation_score,
       rescored.trust_score AS old_trust_score, rescored.trust_band AS old_trust_band
FROM rescored
