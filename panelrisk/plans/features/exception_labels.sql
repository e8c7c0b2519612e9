SELECT record_id, loan_id, reporting_month, (count(finding_type) > 0)::int AS audited_exception,
       coalesce(first(finding_type ORDER BY finding_type = 'SOURCE_CONFLICT', finding_type), 'NONE')
           AS audited_type
FROM loan_months LEFT JOIN audit_findings USING (loan_id, reporting_month)
GROUP BY ALL
