-- uses: transition_matrix, scenario_factors
WITH cells AS (
    SELECT scenario, from_state, 'p_' || lower(to_state) AS name,
           coalesce(probability * factor
                    / nullif(sum(probability * factor) OVER (PARTITION BY scenario, from_state), 0),
                    (from_state = to_state)::int) AS p
    FROM transition_matrix JOIN scenario_factors USING (from_state, to_state)
)
PIVOT cells ON name IN (p_current, p_dpd30, p_dpd60, p_dpd90, p_default, p_prepaid) USING sum(p)
