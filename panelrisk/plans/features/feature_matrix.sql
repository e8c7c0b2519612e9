-- uses: first_rows, snapshot_features, rate_features, history_features, record_trust_scores
SELECT s.*, rate_spread_vs_month, refi_incentive, refi_incentive_pos, n_delinq_last_6m,
       n_delinq_last_12m, ever_delinquent, prev_status_ord, status_worsened, credit_score_band,
       ltv_band, dti_band, state, loan_purpose, occupancy_type, property_type, servicer_name,
       current_status, document_status, source_system, trust_score, n_rules_fired, n_conflicts
FROM snapshot_features s
JOIN rate_features USING (loan_id, reporting_month)
JOIN history_features USING (loan_id, reporting_month)
JOIN first_rows USING (loan_id, reporting_month)
JOIN record_trust_scores USING (record_id)
