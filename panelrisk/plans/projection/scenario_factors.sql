-- What each scenario multiplies the chance of each move by.
-- uses: loan_states
SELECT scenario, a.name AS from_state, b.name AS to_state,
       CASE WHEN b.name = 'DEFAULT' THEN default_hazard_multiplier
            WHEN b.name = 'PREPAID' THEN prepayment_multiplier
            WHEN b.ordinal = a.ordinal + 1 THEN delinquency_hazard_multiplier
            ELSE 1 END AS factor
FROM macro_scenarios, loan_states a, loan_states b
