-- uses: record_rule_checks
SELECT reporting_month, rule_id, count(*) AS n_records,
       count(*) FILTER (contains(rules_fired, rule_id)) AS violations,
       100 * violations / n_records AS violation_pct
FROM record_rule_checks, (SELECT 'R00' || unnest(range(1, 9)) AS rule_id)
GROUP BY reporting_month, rule_id
