-- uses: rule_catalogue, record_rule_checks
SELECT id AS rule_id, name AS rule_name, severity, array_to_string(fields, ',') AS checked_fields,
       (SELECT count(*) FROM record_rule_checks WHERE contains(rules_fired, id)) AS violations,
       (SELECT 100 * avg(contains(rules_fired, id)::int) FROM record_rule_checks) AS violation_pct
FROM rule_catalogue
