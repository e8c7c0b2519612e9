-- uses: record_bundles, review_routing
SELECT b.* EXCLUDE (top_drivers),
       top_drivers[1].feature AS driver_1, top_drivers[1].shap AS shap_1,
       top_drivers[2].feature AS driver_2, top_drivers[2].shap AS shap_2,
       top_drivers[3].feature AS driver_3, top_drivers[3].shap AS shap_3,
       format('anomaly_{0}_{1},trust_{0}_{1}', loan_id, reporting_month) AS artifact_ids
FROM record_bundles b JOIN review_routing USING (loan_id, reporting_month)
WHERE recommended_action != 'AUTO_ACCEPT'
