-- Calibrator k leaves out the loans of part k, and calibrator 5 leaves out none. Each is the
-- isotonic fit by the max-min formula, read off linearly between its knots.
-- uses: logged_scores, record_trust_scores
WITH scores AS (
    SELECT fold, label, score, trust_band, 1 + 0.6 * (1 - trust_score) AS scale,
           if(fold = 'calibrate', ('0x' || md5(s.loan_id)[:8])::bigint % 100 % 5, 5) AS part
    FROM logged_scores s JOIN record_trust_scores USING (record_id)
    WHERE target = 'default_12m' AND model = 'linear'
), points AS (
    SELECT k, score, count(*) AS n, sum(label)::double AS hits,
           (sum(n) OVER upwards)::double AS n_upto, sum(hits) OVER upwards AS hits_upto
    FROM scores JOIN range(6) calibrators(k) ON part != k
    WHERE fold = 'calibrate'
    GROUP BY k, score
    WINDOW upwards AS (PARTITION BY k ORDER BY score)
), runs AS (
    SELECT k, b.score,
           min((b.hits_upto - a.hits_upto + a.hits) / (b.n_upto - a.n_upto + a.n))
               OVER (PARTITION BY k, a.score ORDER BY b.score DESC) AS lowest
    FROM points a JOIN points b USING (k)
    WHERE a.score <= b.score
), knots AS (
    SELECT k, score, max(lowest) AS rate FROM runs GROUP BY ALL
), residuals AS (
    SELECT fold, trust_band, scale, abs(label - if(a.score < b.score,
               a.rate + (b.rate - a.rate) * (s.score - a.score) / (b.score - a.score),
               coalesce(a.rate, b.rate))) AS residual
    FROM scores s
    ASOF LEFT JOIN knots a ON a.k = s.part AND s.score >= a.score
    ASOF LEFT JOIN knots b ON b.k = s.part AND s.score <= b.score
    WHERE residual IS NOT NULL
), margin AS (
    SELECT count(*) AS n_calibrate,
           list_sort(list(residual / scale))
               [least((90 * (count(*) + 1) + 99) // 100, count(*))] AS q
    FROM residuals WHERE fold = 'calibrate'
)
SELECT trust_band, n_calibrate, q, count(*) AS n_holdout, avg(q * scale) AS mean_half_width,
       avg((residual <= q * scale + 1e-9)::int) AS coverage
FROM residuals, margin
WHERE fold = 'holdout' AND n_calibrate > 0
GROUP BY trust_band, n_calibrate, q
HAVING n_holdout >= 50
