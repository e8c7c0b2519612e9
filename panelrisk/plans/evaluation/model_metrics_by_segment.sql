-- uses: logged_scores, record_trust_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, segment, segment_value ORDER BY score)
              + (count(*) OVER (PARTITION BY model, segment, segment_value, score) - 1) / 2 AS place
    FROM (SELECT model, label, score, servicer_name, credit_score_band, trust_band
          FROM logged_scores JOIN loan_months USING (record_id)
          JOIN record_trust_scores USING (record_id)
          WHERE target = 'default_12m')
    UNPIVOT (segment_value FOR segment IN (servicer_name, credit_score_band, trust_band))
)
SELECT model, segment, segment_value, count(*) AS n, avg(label) AS base_rate,
       avg(score) AS mean_score, avg((score - label) ^ 2) AS brier,
       (avg(place) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc
FROM ranked
GROUP BY ALL
