-- uses: classified_lines
SELECT file_name, line_no, f[1] AS loan_id, f[2]::int AS month_index, f[3] AS reporting_month,
       f[4] AS origination_month, f[5]::int AS loan_age_months, f[6]::int AS remaining_term_months,
       f[7]::double AS original_balance, f[8]::double AS current_balance,
       f[9]::double AS interest_rate, f[10] AS credit_score_band, f[11] AS ltv_band,
       f[12] AS dti_band, f[13] AS state, f[14] AS loan_purpose, f[15] AS occupancy_type,
       f[16] AS property_type, f[17] AS servicer_name, f[18] AS current_status,
       f[19]::int AS days_past_due, f[20]::int AS modification_flag, f[21]::int AS prepayment_flag,
       f[22]::int AS default_flag, f[23] AS loss_severity_band, f[24] AS last_updated_at,
       f[25] AS source_system, f[26] AS document_status
FROM classified_lines
WHERE outcome = 'ACCEPTED'
