WITH tested AS (
    SELECT unnest([
        {check_name: 'prepaid_has_flag', given: current_status = 'PREPAID',
         holds: prepayment_flag = 1},
        {check_name: 'default_has_flag', given: current_status = 'DEFAULT',
         holds: default_flag = 1},
        {check_name: 'default_has_severity', given: default_flag = 1,
         holds: loss_severity_band NOT IN ('', 'NA')},
        {check_name: 'severity_only_on_default', given: loss_severity_band NOT IN ('', 'NA'),
         holds: current_status = 'DEFAULT'},
        {check_name: 'prepaid_zero_balance', given: prepayment_flag = 1,
         holds: current_balance <= 0.01},
        {check_name: 'new_loan_current', given: loan_age_months = 0,
         holds: current_status = 'CURRENT'}], recursive := true)
    FROM loan_months
)
SELECT check_name, count(*) FILTER (given) AS n_antecedent,
       count(*) FILTER (given AND NOT coalesce(holds, false)) AS n_breaks,
       100 * n_antecedent / count(*) AS support_pct,
       100 * (n_antecedent - n_breaks) / n_antecedent AS confidence_pct
FROM tested
GROUP BY check_name
HAVING support_pct >= 0.1 AND confidence_pct >= 98
