-- uses: glossary_terms, rule_catalogue
WITH found AS (
    SELECT note_id, 'field' AS kind, field AS entry_id, definition AS entry_text
    FROM reviewer_notes JOIN glossary_terms
        ON field IN ('trust_score', 'exception_type', 'current_status', 'days_past_due')
        OR list_contains([split_part(d.feature, '=', 1) FOR d IN bundle.top_drivers], field)
    UNION
    SELECT note_id, 'rule', id, logic
    FROM reviewer_notes JOIN rule_catalogue ON list_contains(bundle.rules_fired, id)
)
SELECT note_id, row_number() OVER (PARTITION BY note_id ORDER BY kind, entry_id)::int AS "position",
       kind, entry_id, entry_text
FROM found
