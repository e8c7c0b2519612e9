-- uses: readable_times
WITH records AS (
    SELECT p.*, count(*) OVER (PARTITION BY loan_id, reporting_month) AS n_copies,
           floor((epoch((reporting_month || '-01')::timestamp) - epoch(moment)) / 86400) / 30.44
               AS stale_months
    FROM loan_months p LEFT JOIN readable_times ON text = last_updated_at
), checked AS (
    SELECT *, [
        current_balance < 0,
        current_balance > 1.01 * original_balance,
        origination_month > reporting_month OR loan_age_months < 0,
        (current_status = 'CURRENT' AND days_past_due IS DISTINCT FROM 0)
            OR (current_status = 'DPD30' AND coalesce(days_past_due, 0) NOT BETWEEN 30 AND 59)
            OR (current_status = 'DPD60' AND coalesce(days_past_due, 0) NOT BETWEEN 60 AND 89)
            OR (current_status = 'DPD90' AND days_past_due < 90),
        current_status = 'PREPAID' AND current_balance > 0.01,
        coalesce(stale_months NOT BETWEEN -2 AND 3, true),
        document_status IN ('MISSING_NOTE', 'PENDING_REVIEW'),
        n_copies > 1] AS broken,
        [rule FOR rule IN range(1, 9) IF broken[rule]] AS fired
    FROM records
)
SELECT record_id, loan_id, reporting_month, stale_months,
       coalesce(array_to_string(['R00' || rule FOR rule IN fired], ','), '') AS rules_fired,
       len(fired)::int AS n_rules_fired,
       coalesce(list_sum([[3, 2, 3, 3, 2, 1, 1, 3][rule] FOR rule IN fired]), 0)::int
           AS rule_violation_score
FROM checked
