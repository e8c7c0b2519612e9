-- Every tape line with its fields `f`, as text, and its outcome.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM tape_lines
), fields AS (
    SELECT *, [nullif(nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ''), 'NA')
               FOR x IN raw] AS f
    FROM split
)
SELECT file_name, line_no, line_text, f, CASE
    WHEN line_text IN ('', concat_ws(',', 'loan_id,month_index,reporting_month,origination_month',
        'loan_age_months,remaining_term_months,original_balance,current_balance,interest_rate',
        'credit_score_band,ltv_band,dti_band,state,loan_purpose,occupancy_type,property_type',
        'servicer_name,current_status,days_past_due,modification_flag,prepayment_flag',
        'default_flag,loss_severity_band,last_updated_at,source_system,document_status'))
        THEN 'SKIPPED'
    WHEN len(f) != 26 OR array_to_string(raw, ',') != line_text THEN 'FIELD_COUNT'
    WHEN f[1] IS NULL OR f[3] IS NULL THEN 'MISSING_KEY'
    WHEN list_bool_or([NOT regexp_full_match(f[i], '\d{4}-(0[1-9]|1[0-2])') FOR i IN [3, 4]])
        THEN 'BAD_MONTH'
    WHEN list_bool_or([NOT regexp_full_match(f[i], '-?\d+(\.\d+)?') FOR i IN [7, 8, 9]])
      OR list_bool_or([NOT regexp_full_match(f[i], '-?\d+')
                       OR try_cast(f[i] AS double) NOT BETWEEN -2147483648 AND 2147483647
                       FOR i IN [2, 5, 6, 19, 20, 21, 22]])
        THEN 'BAD_NUMBER'
    ELSE 'ACCEPTED' END AS outcome
FROM fields
