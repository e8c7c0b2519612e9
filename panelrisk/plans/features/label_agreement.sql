-- uses: target_labels, forward_labels
SELECT target, count(*) AS n, count(*) FILTER (label = 1 AND derived = 1) AS n_both,
       count(*) FILTER (label = 1 AND derived = 0) AS n_stored_only,
       count(*) FILTER (label = 0 AND derived = 1) AS n_derived_only,
       100 * avg((label = derived)::int) AS agreement_pct
FROM (UNPIVOT forward_labels ON columns('\dm$') INTO NAME target VALUE derived)
JOIN target_labels USING (loan_id, reporting_month, target)
WHERE known_in <= '2025-12'
GROUP BY target
