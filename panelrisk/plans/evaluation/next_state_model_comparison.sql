-- uses: first_rows, loan_time_split, transition_matrix, loan_states
WITH chances AS (
    SELECT record_id, next_state, to_state, unnest(['logged', 'matrix']) AS model,
           unnest([[p_current, p_dpd30, p_dpd60, p_dpd90, p_default, p_prepaid][ordinal + 1],
                   probability]) AS chance
    FROM first_rows
    JOIN loan_time_split USING (loan_id, reporting_month)
    JOIN score_log USING (loan_id, reporting_month)
    JOIN transition_matrix ON from_state = current_status
    JOIN loan_states ON name = to_state
    WHERE split = 'val' AND next_state IN (SELECT name FROM loan_states)
      AND p_current + p_dpd30 + p_dpd60 + p_dpd90 + p_default + p_prepaid IS NOT NULL
), guesses AS (
    SELECT model, record_id, next_state, first(to_state ORDER BY chance DESC, to_state) AS guess,
           -ln(greatest(max(chance) FILTER (to_state = next_state), 1e-6)) AS loss
    FROM chances
    GROUP BY ALL
), by_state AS (
    SELECT model, name, count(*) FILTER (guess = next_state) AS hits,
           2 * hits / (hits + count(*)) AS f1
    FROM guesses JOIN loan_states ON name IN (guess, next_state)
    GROUP BY model, name
)
SELECT model, count(*) AS n, avg(loss) AS log_loss, avg((guess = next_state)::int) AS accuracy,
       (SELECT avg(f1) FROM by_state WHERE model = g.model) AS macro_f1
FROM guesses g
GROUP BY model
