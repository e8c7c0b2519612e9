-- The PSI of each watched feature, for the whole book (`scope` is '') and for each servicer.
-- uses: panel_cells
WITH cells AS (
    SELECT unnest(['', ':' || servicer_name]) AS scope, column_name AS feature, number, text,
           missing, period = 'train' AS expected
    FROM panel_cells
    WHERE column_name IN ('interest_rate', 'current_balance', 'loan_age_months',
        'remaining_term_months', 'days_past_due', 'credit_score_band', 'ltv_band', 'dti_band',
        'state', 'loan_purpose', 'servicer_name', 'current_status', 'document_status',
        'source_system')
), sorted AS (
    SELECT scope, feature, list(number ORDER BY number) AS v, count(*) - 1 AS last
    FROM cells
    WHERE expected AND number IS NOT NULL
    GROUP BY scope, feature
    HAVING count(DISTINCT number) > 10
), deciles AS (
    SELECT scope, feature, list_sort(list_distinct([
        v[k * last // 10 + 1]
            + coalesce(v[k * last // 10 + 2] - v[k * last // 10 + 1], 0) * (k * last % 10) / 10
        FOR k IN range(11)])) AS edges
    FROM sorted
), bins AS (
    SELECT scope, feature, edges IS NOT NULL AS by_decile,
           CASE WHEN edges IS NULL THEN coalesce(text, (number + 0)::text)
                WHEN number BETWEEN edges[1] AND edges[-1]
                THEN len([edge FOR edge IN edges[2:] IF edge < number])::text END AS bin,
           count(*) FILTER (expected AND NOT missing) AS e_rows,
           count(*) FILTER (NOT expected AND NOT missing) AS a_rows
    FROM cells LEFT JOIN deciles USING (scope, feature)
    GROUP BY ALL
), shares AS (
    SELECT *, if(by_decile, bin IS NOT NULL, e_rows > 0) AS is_bin,
           greatest(e_rows / greatest(sum(e_rows) OVER own, 1), 1e-6) AS e,
           greatest(a_rows / greatest(sum(a_rows) FILTER (bin IS NOT NULL) OVER own, 1), 1e-6) AS a
    FROM bins
    WINDOW own AS (PARTITION BY scope, feature)
)
SELECT scope, feature, sum(e_rows)::bigint AS n_expected, sum(a_rows)::bigint AS n_actual,
       if(least(n_expected, n_actual) > 0, sum((a - e) * ln(a / e)) FILTER (is_bin), NULL) AS psi,
       if(psi IS NULL, NULL, sum(if(is_bin, 0, a_rows)) / n_actual) AS outside_share,
       CASE WHEN psi >= 0.25 THEN 'SIGNIFICANT' WHEN psi >= 0.1 THEN 'moderate'
            WHEN psi < 0.1 THEN 'stable' END AS assessment
FROM shares
GROUP BY scope, feature
