-- uses: isotonic_calibration
WITH holdout AS (
    SELECT target, model, label, round(calibrated, 9) AS p
    FROM isotonic_calibration
    WHERE fold = 'holdout'
), deciles AS (
    SELECT target, model, list_sort(list_distinct([
        v[k * last // 10 + 1]
            + coalesce(v[k * last // 10 + 2] - v[k * last // 10 + 1], 0) * (k * last % 10) / 10
        FOR k IN range(11)])) AS edges
    FROM (SELECT target, model, list(p ORDER BY p) AS v, count(*) - 1 AS last
          FROM holdout GROUP BY ALL)
), binned AS (
    SELECT *, len([edge FOR edge IN edges[2:] IF edge < p]) AS bin
    FROM holdout JOIN deciles USING (target, model)
)
SELECT target, model, row_number() OVER (PARTITION BY target, model ORDER BY bin)::int AS bin_no,
       count(*) AS n, avg(p) AS mean_pred, avg(label) AS obs_rate
FROM binned
GROUP BY target, model, bin
