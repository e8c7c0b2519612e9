-- uses: fused_anomaly_scores, first_rows
WITH labelled AS (
    FROM fused_anomaly_scores JOIN first_rows USING (loan_id, reporting_month)
    WHERE exception_required IS NOT NULL
), thresholds AS (
    SELECT signal, sum(exception_required) AS hits, count(*) - hits AS misses,
           sum(hits) OVER downwards / sum(count(*)) OVER downwards AS "precision",
           sum(hits) OVER downwards / sum(hits) OVER own AS recall,
           hits / sum(hits) OVER own AS rise, misses / sum(misses) OVER own AS run
    FROM labelled UNPIVOT (score FOR signal IN (exception_prob, anomaly_score))
    WHERE (SELECT count(DISTINCT exception_required) FROM labelled) = 2
    GROUP BY signal, score
    WINDOW own AS (PARTITION BY signal), downwards AS (own ORDER BY score DESC)
), figures AS (
    SELECT signal, sum(run * (recall - rise / 2)) AS auc, sum(rise * "precision") AS pr_auc,
           max(if("precision" >= 0.9, recall, 0)) AS best_recall
    FROM thresholds
    GROUP BY signal
)
SELECT count(*) AS n, count(*) FILTER (exception_required = 1) AS n_exceptions,
       (SELECT auc FROM figures WHERE signal = 'exception_prob') AS exception_auc,
       (SELECT pr_auc FROM figures WHERE signal = 'exception_prob') AS exception_pr_auc,
       (SELECT auc FROM figures WHERE signal = 'anomaly_score') AS fused_auc,
       (SELECT best_recall FROM figures WHERE signal = 'anomaly_score') AS fused_recall_at_p90,
       avg(if(exception_type_pred = exception_type, 1, 0)) FILTER (exception_type != 'NONE')
           AS type_accuracy
FROM labelled
