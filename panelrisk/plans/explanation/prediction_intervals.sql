-- uses: default_residuals, first_rows, record_trust_scores
SELECT loan_id, reporting_month, trees_default_12m AS probability, trust_score,
       q * (1 + 0.6 * (1 - trust_score)) AS half_width,
       if(half_width > probability, 0, probability - half_width) AS lower_bound,
       if(probability + half_width > 1, 1, probability + half_width) AS upper_bound,
       if(half_width > 1, 0, 1 - half_width) AS confidence
FROM score_log
JOIN first_rows USING (loan_id, reporting_month)
JOIN record_trust_scores USING (record_id, loan_id, reporting_month),
     (SELECT quantile_cont(residual / scale, 0.9) AS q
      FROM default_residuals WHERE fold = 'calibrate')
WHERE trees_default_12m IS NOT NULL
