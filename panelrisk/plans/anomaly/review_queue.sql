-- uses: fused_anomaly_scores, loan_time_split, first_rows, record_trust_scores
WITH worst AS (
    SELECT * FROM fused_anomaly_scores JOIN loan_time_split USING (loan_id, reporting_month)
    WHERE split = 'val'
    QUALIFY row_number() OVER (PARTITION BY loan_id
                               ORDER BY anomaly_score DESC, reporting_month) = 1
)
SELECT loan_id, reporting_month,
       row_number() OVER (ORDER BY anomaly_score DESC, loan_id)::int AS "position",
       anomaly_score, worst.trust_score, exception_type_pred, rules_fired, current_status,
       days_past_due, current_balance, original_balance, servicer_name, document_status,
       if(rules_fired != '', 'RULES,', '') || if(n_conflicts > 0, 'CONFLICT,', '')
           || if(outlier_percentile > 0.95, 'OUTLIER,', '') || 'MODEL' AS reasons,
       reasons LIKE '%,%,%' AS corroborated,
       if(anomaly_score > 0.7, 'ESCALATE', 'REVIEW') AS recommended_action
FROM worst
JOIN first_rows USING (loan_id, reporting_month)
JOIN record_trust_scores USING (record_id, loan_id, reporting_month)
QUALIFY "position" <= 24
