-- uses: target_labels, loan_time_split
SELECT target, loan_id, reporting_month,
       CASE WHEN split = 'train' THEN 'train'
            WHEN 2 * dense_rank() OVER (own ORDER BY reporting_month)
                 <= count(DISTINCT reporting_month) OVER own THEN 'calibrate'
            ELSE 'holdout' END AS fold,
       label
FROM target_labels JOIN loan_time_split USING (loan_id, reporting_month)
WHERE (split = 'train' AND known_in <= '2024-06') OR (split = 'val' AND known_in <= '2025-12')
WINDOW own AS (PARTITION BY target, split)
