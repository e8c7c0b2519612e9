-- uses: cohort_outcomes
SELECT month_ahead, count(*) AS n_cohort, count(*) FILTER (followed) AS n_followed,
       count(*) FILTER (reporting) AS n_reporting, avg(defaulted) FILTER (followed) AS cum_default,
       avg(prepaid) FILTER (followed) AS cum_prepay
FROM cohort_outcomes
GROUP BY month_ahead
