-- uses: fused_anomaly_scores
SELECT loan_id, reporting_month, anomaly_score, trust_score,
       CASE WHEN anomaly_score > 0.7 THEN 'ESCALATE'
            WHEN anomaly_score > 0.4 OR trust_score < 0.5 THEN 'REVIEW'
            ELSE 'AUTO_ACCEPT' END AS recommended_action
FROM fused_anomaly_scores
