-- uses: record_trust_scores
WITH months AS (
    SELECT max(exception_required) AS label, unnest(['any', 'strong']) AS signal_set,
           unnest([bool_or(n_conflicts > 0 OR n_rules_fired > 0),
                   bool_or(n_conflicts > 0 OR rules_fired ~ '.*R00[12348].*')]) AS flagged
    FROM record_trust_scores JOIN loan_months USING (record_id, loan_id, reporting_month)
    GROUP BY loan_id, reporting_month
)
SELECT signal_set, count(label) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND label = 1) AS n_exceptions,
       100 * n_exceptions / greatest(n_flagged, 1) AS precision_pct
FROM (VALUES ('any'), ('strong')) sets(signal_set) LEFT JOIN months USING (signal_set)
GROUP BY signal_set
