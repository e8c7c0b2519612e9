-- uses: logged_scores
SELECT target, model, row_number() OVER downwards AS "position", score AS threshold,
       (sum(sum(label)) OVER downwards)::bigint AS true_positives,
       (sum(sum(1 - label)) OVER downwards)::bigint AS false_positives,
       true_positives / (true_positives + false_positives) AS "precision",
       true_positives / nullif(sum(sum(label)) OVER own, 0) AS recall,
       false_positives / nullif(sum(sum(1 - label)) OVER own, 0) AS false_positive_rate
FROM logged_scores
GROUP BY target, model, score
WINDOW own AS (PARTITION BY target, model), downwards AS (own ORDER BY score DESC)
