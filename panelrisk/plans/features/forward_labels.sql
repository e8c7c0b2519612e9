-- uses: first_rows
WITH ahead AS (
    SELECT loan_id, reporting_month, current_status,
           list(current_status) OVER next_year AS statuses,
           list(default_flag) OVER next_year AS defaults,
           list(prepayment_flag) OVER next_year AS prepayments
    FROM first_rows
    WINDOW next_year AS (PARTITION BY loan_id ORDER BY reporting_month
                         ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
)
SELECT loan_id, reporting_month,
       if(list_has_any(statuses[:3], ['DPD30', 'DPD60', 'DPD90']), 1, 0) AS delinq_3m,
       if(list_has_any(statuses[:6], ['DPD30', 'DPD60', 'DPD90']), 1, 0) AS delinq_6m,
       if(list_contains(defaults, 1), 1, 0) AS default_12m,
       if(list_contains(prepayments, 1), 1, 0) AS prepay_12m,
       if(current_status IN ('DEFAULT', 'PREPAID'), current_status, statuses[1]) AS following_state
FROM ahead
