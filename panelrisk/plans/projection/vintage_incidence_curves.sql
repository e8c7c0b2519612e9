-- uses: first_rows
WITH at_risk AS (
    SELECT vintage, current_status,
           date_diff('month', (loans.origination_month || '-01')::date,
                     (reporting_month || '-01')::date)::int AS age_months
    FROM first_rows JOIN loans USING (loan_id)
    QUALIFY reporting_month <= coalesce(
        min(reporting_month) FILTER (current_status IN ('DEFAULT', 'PREPAID'))
            OVER (PARTITION BY loan_id), reporting_month)
), ages AS (
    SELECT vintage, age_months, count(*) AS n_at_risk,
           count(*) FILTER (current_status = 'DEFAULT') AS n_default,
           count(*) FILTER (current_status = 'PREPAID') AS n_prepay
    FROM at_risk
    WHERE vintage IS NOT NULL AND age_months >= 0
    GROUP BY ALL
), survivors AS (
    SELECT *, (SELECT coalesce(product(1 - (n_default + n_prepay) / n_at_risk), 1) FROM ages
               WHERE vintage = a.vintage AND age_months < a.age_months) AS survival
    FROM ages a
)
SELECT * EXCLUDE (survival), sum(survival * n_default / n_at_risk) OVER by_age AS cum_default,
       sum(survival * n_prepay / n_at_risk) OVER by_age AS cum_prepay
FROM survivors
WINDOW by_age AS (PARTITION BY vintage ORDER BY age_months)
