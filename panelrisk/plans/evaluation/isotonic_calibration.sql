-- The fitted value at a score is the largest, over all starts at or below it, of the smallest
-- mean label of any run of scores from that start to an end at or above it.
-- uses: logged_scores
WITH points AS (
    SELECT target, model, score, count(*) AS n, sum(label)::double AS hits,
           (sum(n) OVER upwards)::double AS n_upto, sum(hits) OVER upwards AS hits_upto
    FROM logged_scores
    WHERE fold = 'calibrate'
    GROUP BY target, model, score
    WINDOW upwards AS (PARTITION BY target, model ORDER BY score)
), runs AS (
    SELECT target, model, b.score,
           min((b.hits_upto - a.hits_upto + a.hits) / (b.n_upto - a.n_upto + a.n))
               OVER (PARTITION BY target, model, a.score ORDER BY b.score DESC) AS lowest
    FROM points a JOIN points b USING (target, model)
    WHERE a.score <= b.score
), knots AS (
    SELECT target, model, score, max(lowest) AS rate FROM runs GROUP BY ALL
)
SELECT s.target, s.model, loan_id, reporting_month, fold, label, s.score,
       if(a.score < b.score, a.rate + (b.rate - a.rate) * (s.score - a.score) / (b.score - a.score),
          coalesce(a.rate, b.rate)) AS calibrated
FROM logged_scores s
ASOF LEFT JOIN knots a ON a.target = s.target AND a.model = s.model AND s.score >= a.score
ASOF LEFT JOIN knots b ON b.target = s.target AND b.model = s.model AND s.score <= b.score
WHERE calibrated IS NOT NULL
