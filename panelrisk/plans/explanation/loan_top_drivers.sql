-- uses: latest_loan_records, ranked_contributions, record_rule_checks
SELECT loan_id, reporting_month, max(prob_default_12m) AS prob_default_12m,
       arg_min(contribution, place) AS top_contribution,
       concat_ws(' | rules: ', string_agg(feature, ', ' ORDER BY place), nullif(rules_fired, ''))
           AS top_drivers
FROM latest_loan_records
JOIN ranked_contributions USING (loan_id, reporting_month)
JOIN record_rule_checks USING (record_id, loan_id, reporting_month)
WHERE place <= 3
GROUP BY loan_id, reporting_month, rules_fired
