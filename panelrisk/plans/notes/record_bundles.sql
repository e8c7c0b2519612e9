-- The facts about every loan-month that has a fused anomaly score.
-- uses: fused_anomaly_scores, first_rows, record_rule_checks, ranked_contributions
WITH explained AS (
    SELECT loan_id, reporting_month, max(prob_default_12m) AS prob_default_12m,
           list({feature: feature, shap: contribution} ORDER BY place) AS top_drivers
    FROM ranked_contributions
    WHERE place <= 3
    GROUP BY ALL
)
SELECT loan_id, reporting_month, current_status, days_past_due, prob_default_12m, trust_score,
       anomaly_score, exception_type_pred, rules_fired, top_drivers
FROM fused_anomaly_scores
JOIN explained USING (loan_id, reporting_month)
JOIN first_rows USING (loan_id, reporting_month)
JOIN record_rule_checks USING (record_id, loan_id, reporting_month)
