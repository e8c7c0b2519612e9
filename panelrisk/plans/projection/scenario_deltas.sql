-- uses: scenario_segment_outcomes
WITH deltas AS (
    SELECT segment, segment_value, n_loans, a.cum_default_12m AS base_default,
           b.cum_default_12m AS adverse_default,
           100 * (adverse_default - base_default) AS adverse_delta_pp
    FROM scenario_segment_outcomes a
    JOIN scenario_segment_outcomes b USING (segment, segment_value, n_loans)
    WHERE a.scenario = 'base' AND b.scenario = 'adverse_credit'
)
SELECT segment, segment_value,
       row_number() OVER (PARTITION BY segment ORDER BY round(adverse_delta_pp, 9) DESC,
                                                        segment_value)::int AS "position",
       n_loans, base_default, adverse_default, adverse_delta_pp
FROM deltas
QUALIFY segment = 'credit_score_band' OR (segment = 'state' AND "position" <= 8)
