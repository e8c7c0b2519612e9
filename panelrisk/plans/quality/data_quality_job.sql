-- uses: record_trust_scores, source_reconciliation, drift_psi
SELECT count(*) AS n_records, count(DISTINCT loan_id) AS n_loans,
       100 * avg((n_rules_fired > 0)::int) AS pct_any_rule,
       (SELECT count(*) FROM source_reconciliation) AS n_reconciled,
       (SELECT 100 * avg((n_conflicts > 0)::int) FROM source_reconciliation)
           AS pct_reconciled_conflict,
       count(*) FILTER (trust_band = 'LOW') AS n_low,
       count(*) FILTER (trust_band = 'MEDIUM') AS n_medium,
       count(*) FILTER (trust_band = 'HIGH') AS n_high,
       100 * avg((trust_band = 'LOW')::int) AS pct_low_trust,
       (SELECT count(*) FROM drift_psi WHERE psi >= 0.1) AS n_unstable_features
FROM record_trust_scores
