-- uses: record_trust_scores
SELECT reporting_month, count(*) AS n_records, avg(trust_score) AS mean_trust,
       100 * avg((trust_band = 'LOW')::int) AS pct_low_trust
FROM record_trust_scores
GROUP BY reporting_month
