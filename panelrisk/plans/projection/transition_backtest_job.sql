-- uses: projected_paths, observed_incidence
SELECT month_ahead, n_cohort, avg(p) FILTER (state = 'DEFAULT') AS cum_default_model,
       avg(p) FILTER (state = 'PREPAID') AS cum_prepay_model,
       cum_default AS cum_default_observed, cum_prepay AS cum_prepay_observed
FROM projected_paths JOIN observed_incidence USING (month_ahead)
WHERE scenario = ''
GROUP BY ALL
