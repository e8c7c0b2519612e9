-- uses: cohort_loans, stressed_transition_matrix
WITH RECURSIVE moves AS (
    SELECT scenario, from_state AS state, upper(name[3:]) AS to_state, chance
    FROM (UNPIVOT stressed_transition_matrix ON columns('^p_') INTO NAME name VALUE chance)
), mass AS (
    SELECT scenario, 0 AS month_ahead, current_status AS state, count(*)::double AS loans
    FROM cohort_loans, macro_scenarios
    GROUP BY ALL
    UNION ALL
    SELECT scenario, month_ahead + 1, coalesce(to_state, state), sum(loans * coalesce(chance, 1))
    FROM mass LEFT JOIN moves USING (scenario, state)
    WHERE month_ahead < 12
    GROUP BY ALL
)
SELECT scenario, month_ahead, round(sum(loans))::bigint AS n_loans,
       sum(loans) FILTER (state = 'DEFAULT') / n_loans AS cum_default,
       sum(loans) FILTER (state = 'PREPAID') / n_loans AS cum_prepay,
       sum(loans) FILTER (state LIKE 'DPD%') / n_loans AS delinquent_share
FROM mass
WHERE month_ahead > 0
GROUP BY scenario, month_ahead
