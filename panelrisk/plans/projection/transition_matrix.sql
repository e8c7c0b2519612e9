-- uses: first_rows, loan_time_split, loan_states
WITH train AS (
    FROM first_rows JOIN loan_time_split USING (loan_id, reporting_month) WHERE split = 'train'
)
SELECT a.name AS from_state, b.name AS to_state, count(record_id) AS n_transitions,
       n_transitions / greatest(sum(n_transitions) OVER (PARTITION BY a.name), 1) AS probability
FROM loan_states a JOIN loan_states b ON a.ordinal < 4
LEFT JOIN train ON current_status = a.name AND next_state = b.name
GROUP BY a.name, b.name
