-- uses: stability_indices
SELECT servicer_name, feature, n_expected, n_actual, psi, outside_share, assessment
FROM stability_indices
JOIN (SELECT servicer_name FROM loan_months GROUP BY servicer_name
      HAVING min(reporting_month) <= '2025-06' AND max(reporting_month) > '2025-06')
    ON scope = ':' || servicer_name
WHERE feature != 'servicer_name'
