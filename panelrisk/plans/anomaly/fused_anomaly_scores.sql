-- uses: first_rows, record_trust_scores
SELECT loan_id, reporting_month, trust_score,
       least((n_rules_fired + n_conflicts) / 5, 1) AS rule_signal,
       (rank() OVER (ORDER BY outlier_raw) + (count(*) OVER (PARTITION BY outlier_raw) - 1) / 2)
           / count(*) OVER () AS outlier_percentile,
       exception_prob, exception_type_pred,
       0.45 * rule_signal + 0.15 * outlier_percentile + 0.40 * exception_prob AS anomaly_score
FROM score_log
JOIN first_rows USING (loan_id, reporting_month)
JOIN record_trust_scores USING (record_id, loan_id, reporting_month)
WHERE outlier_raw IS NOT NULL AND exception_prob IS NOT NULL
