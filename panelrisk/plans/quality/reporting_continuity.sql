-- uses: first_rows
WITH steps AS (
    SELECT a.record_id, a.servicer_name,
           date_diff('month', (a.reporting_month || '-01')::date,
                     (min(b.reporting_month) FILTER (b.reporting_month > a.reporting_month)
                      || '-01')::date) - 1 AS skipped,
           min(b.reporting_month) FILTER (b.current_status IN ('DEFAULT', 'PREPAID')) AS closed_in,
           a.reporting_month
    FROM first_rows a JOIN first_rows b USING (loan_id)
    WHERE a.servicer_name IS NOT NULL
    GROUP BY a.record_id, a.servicer_name, a.reporting_month
)
SELECT servicer_name, count(*) AS n_loan_months, count(*) FILTER (skipped > 0) AS n_gaps,
       coalesce(sum(skipped), 0)::bigint AS n_months_skipped,
       count(*) FILTER (skipped IS NULL AND closed_in IS NULL AND reporting_month < '2025-12')
           AS n_vanished,
       count(*) FILTER (reporting_month > closed_in) AS n_after_closing
FROM steps
GROUP BY servicer_name
