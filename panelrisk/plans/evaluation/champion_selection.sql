-- uses: binary_model_metrics, isotonic_calibration
WITH chosen AS (
    SELECT target, max(roc_auc) FILTER (model = 'linear') AS linear_auc,
           max(roc_auc) FILTER (model = 'trees') AS trees_auc,
           if(linear_auc - trees_auc > 0.02, 'linear', 'trees') AS champion
    FROM binary_model_metrics
    GROUP BY target
)
SELECT c.*, count(label) AS n_holdout, avg((score - label) ^ 2) AS brier_raw,
       avg((calibrated - label) ^ 2) AS brier_calibrated
FROM chosen c
LEFT JOIN isotonic_calibration i ON i.target = c.target AND model = champion AND fold = 'holdout'
GROUP BY ALL
