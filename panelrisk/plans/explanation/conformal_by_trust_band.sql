-- uses: default_residuals
WITH margins AS (
    SELECT trust_band, count(*) AS n_calibrate, quantile_cont(residual, 0.9) AS half_width
    FROM default_residuals
    WHERE fold = 'calibrate'
    GROUP BY trust_band
)
SELECT trust_band, n_calibrate, count(*) AS n_holdout, half_width,
       avg((residual <= half_width + 1e-9)::int) AS coverage
FROM default_residuals JOIN margins USING (trust_band)
WHERE fold = 'holdout'
GROUP BY trust_band, n_calibrate, half_width
HAVING least(n_calibrate, n_holdout) >= 50
