-- Each logged score whose outcome is known, with its label and fold.
-- uses: target_labels
SELECT target, split_part(name, '_', 1) AS model, record_id, loan_id, reporting_month, label, score,
       if(2 * dense_rank() OVER (PARTITION BY name ORDER BY reporting_month)
          <= count(DISTINCT reporting_month) OVER (PARTITION BY name),
          'calibrate', 'holdout') AS fold
FROM (UNPIVOT score_log ON columns('^(?:linear|trees)_') INTO NAME name VALUE score)
JOIN target_labels USING (loan_id, reporting_month)
WHERE ends_with(name, target) AND known_in <= '2025-12'
