-- uses: record_trust_scores
SELECT servicer_name, count(*) AS n_records, avg(trust_score) AS mean_trust,
       100 * avg((trust_band = 'LOW')::int) AS pct_low_trust,
       100 * avg((n_rules_fired > 0)::int) AS pct_any_rule,
       100 * avg((n_conflicts > 0)::int) AS pct_source_conflict
FROM record_trust_scores JOIN loan_months USING (record_id)
WHERE servicer_name IS NOT NULL
GROUP BY servicer_name
