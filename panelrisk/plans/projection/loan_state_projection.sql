-- uses: projected_paths, cohort_loans
PIVOT (
    SELECT scenario, loan_id, current_status AS start_state, 'p_' || lower(paths.state) AS name, p
    FROM projected_paths paths JOIN cohort_loans USING (loan_id)
    WHERE month_ahead = 12 AND scenario != ''
) ON name IN (p_current, p_dpd30, p_dpd60, p_dpd90, p_default, p_prepaid) USING sum(p)
