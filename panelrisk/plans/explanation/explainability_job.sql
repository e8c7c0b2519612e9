-- uses: target_folds, stored_model_scores, ranked_contributions, feature_matrix
WITH listed AS (
    SELECT loan_id, reporting_month, label, unnest([-1, label]) AS list_no,
           unnest([-1, 2 * label - 1]) * prob_default_12m AS sort_key
    FROM target_folds JOIN stored_model_scores USING (loan_id, reporting_month)
    WHERE target = 'default_12m' AND fold != 'train'
), foremost AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY list_no, loan_id ORDER BY sort_key, reporting_month) = 1
), chosen AS (
    SELECT DISTINCT loan_id, reporting_month, label FROM foremost
    QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY sort_key, loan_id) <= 10
)
SELECT loan_id, reporting_month, place AS "position", feature, contribution, prob_default_12m,
       label, trust_score
FROM chosen
JOIN ranked_contributions USING (loan_id, reporting_month)
JOIN feature_matrix USING (loan_id, reporting_month)
WHERE place <= 5
