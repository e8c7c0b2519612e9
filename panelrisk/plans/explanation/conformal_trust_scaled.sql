-- uses: default_residuals
SELECT trust_band, n_calibrate, q, count(*) AS n_holdout, avg(q * scale) AS mean_half_width,
       avg((residual <= q * scale + 1e-9)::int) AS coverage
FROM default_residuals,
     (SELECT count(*) AS n_calibrate, quantile_cont(residual / scale, 0.9) AS q
      FROM default_residuals WHERE fold = 'calibrate')
WHERE fold = 'holdout' AND n_calibrate > 0
GROUP BY trust_band, n_calibrate, q
HAVING n_holdout >= 50
