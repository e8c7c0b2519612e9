-- uses: logged_scores, threshold_curve
WITH steps AS (
    SELECT *, recall - lag(recall, 1, 0) OVER curve AS rise,
           false_positive_rate - lag(false_positive_rate, 1, 0) OVER curve AS run
    FROM threshold_curve
    WHERE recall IS NOT NULL AND false_positive_rate IS NOT NULL
    WINDOW curve AS (PARTITION BY target, model ORDER BY "position")
), areas AS (
    SELECT target, model, sum(run * (recall - rise / 2)) AS roc_auc,
           sum(rise * "precision") AS pr_auc,
           max(if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall))) AS f1_best,
           max(if("precision" >= 0.9, recall, 0)) AS recall_at_p90
    FROM steps
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (own ORDER BY score DESC, loan_id, reporting_month)
              <= greatest(count(*) OVER own // 10, 1) AS in_top
    FROM logged_scores
    WINDOW own AS (PARTITION BY target, model)
)
SELECT target, model, count(*) AS n, avg(label) AS base_rate, avg((score - label) ^ 2) AS brier,
       roc_auc, pr_auc, f1_best, recall_at_p90, avg(label) FILTER (in_top) AS precision_top10
FROM ranked LEFT JOIN areas USING (target, model)
GROUP BY ALL
