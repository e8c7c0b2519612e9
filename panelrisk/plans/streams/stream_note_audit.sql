-- uses: note_grounding_check
SELECT strftime(make_timestamp(epoch_us(written_at)), '%Y-%m') AS written_month,
       coalesce(writer, 'unknown') AS writer, count(*) AS n_notes,
       count(*) FILTER (grounded) AS n_accepted, count(*) FILTER (NOT grounded) AS n_rejected,
       count(*) FILTER (unmatched_numbers = '<EMPTY_OUTPUT>') AS n_blank,
       count(*) FILTER (regexp_matches(unmatched_numbers, '\d')) AS n_bad_numbers,
       count(*) FILTER (unmatched_rule_ids != '') AS n_bad_rules
FROM (SELECT DISTINCT note_id, written_at, writer FROM reviewer_notes)
JOIN note_grounding_check USING (note_id)
GROUP BY ALL
