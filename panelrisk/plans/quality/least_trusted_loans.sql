-- uses: latest_loan_records, record_trust_scores
SELECT loan_id, reporting_month, row_number() OVER (ORDER BY trust_score, loan_id) AS "position",
       trust_score, rules_fired, n_conflicts, servicer_name, current_status
FROM latest_loan_records JOIN record_trust_scores USING (record_id, loan_id, reporting_month)
QUALIFY trust_score < 0.6 OR "position" = 1
