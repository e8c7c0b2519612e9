-- uses: record_trust_scores
WITH findings AS (
    SELECT loan_id, reporting_month, finding_type, max(n_rules_fired + n_conflicts) > 0 AS caught
    FROM audit_findings JOIN record_trust_scores USING (loan_id, reporting_month)
    WHERE finding_type != 'SOURCE_CONFLICT'
    GROUP BY ALL
)
SELECT finding_type, count(*) AS n_findings, count(*) FILTER (caught) AS n_caught,
       100 * n_caught / n_findings AS recall_pct
FROM findings
GROUP BY finding_type
