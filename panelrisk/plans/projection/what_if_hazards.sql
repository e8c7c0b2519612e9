-- uses: cohort_loans, feature_cells, loan_states
WITH altered AS (
    SELECT loan_id, name AS from_state, step::int AS month_ahead, feature,
           if(feature = 'current_status', name, text) AS text,
           CASE feature WHEN 'loan_age_months' THEN number + step
                        WHEN 'status_ord' THEN ordinal
                        WHEN 'days_past_due' THEN [0, 42, 72, 120][ordinal + 1]
                        WHEN 'is_delinq_now' THEN sign(ordinal)
                        ELSE number END AS number
    FROM feature_cells SEMI JOIN cohort_loans USING (loan_id, reporting_month),
         loan_states, range(1, 13) steps(step)
    WHERE ordinal < 4
), odds AS (
    SELECT loan_id, from_state, month_ahead, 'p_' || lower(outcome) AS name,
           exp(sum(weight * if(category = '', (number - center) / spread, (text = category)::int)))
               AS odds
    FROM altered JOIN model_weights USING (feature)
    WHERE model_name = 'next_state'
    GROUP BY ALL
), cells AS (
    SELECT * REPLACE (odds / sum(odds) OVER (PARTITION BY loan_id, from_state, month_ahead) AS odds)
    FROM odds
)
PIVOT cells ON name IN (p_current, p_dpd30, p_dpd60, p_dpd90, p_default, p_prepaid) USING sum(odds)
