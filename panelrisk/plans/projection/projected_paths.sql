-- Each cohort loan's chance `p` of each state by month ahead; under every scenario, and under
-- none, which has the name ''.
-- uses: cohort_loans, what_if_hazards, scenario_factors
WITH RECURSIVE hazards AS (
    SELECT loan_id, from_state, month_ahead, upper(name[3:]) AS to_state, chance
    FROM (UNPIVOT what_if_hazards ON columns('^p_') INTO NAME name VALUE chance)
), moves AS MATERIALIZED (
    SELECT scenario, loan_id, from_state AS state, month_ahead - 1 AS month_ahead, to_state,
           chance * factor / sum(chance * factor)
               OVER (PARTITION BY scenario, loan_id, from_state, month_ahead) AS chance
    FROM hazards JOIN scenario_factors USING (from_state, to_state)
    UNION ALL
    SELECT '', loan_id, from_state, month_ahead - 1, to_state, chance FROM hazards
), mass AS (
    SELECT scenario, loan_id, 0 AS month_ahead, current_status AS state, 1::double AS p
    FROM cohort_loans, (SELECT DISTINCT scenario FROM moves)
    UNION ALL
    SELECT scenario, loan_id, month_ahead + 1, coalesce(to_state, state),
           sum(p * coalesce(chance, 1))
    FROM mass LEFT JOIN moves USING (scenario, loan_id, month_ahead, state)
    WHERE month_ahead < 12
    GROUP BY ALL
)
SELECT * FROM mass WHERE month_ahead > 0
