-- uses: logged_scores, feature_matrix
WITH foremost AS (
    SELECT *, if(label = 1, 'FALSE_NEGATIVE', 'FALSE_POSITIVE') AS kind,
           if(label = 1, score, -score) AS badness
    FROM logged_scores
    WHERE target = 'default_12m' AND model = 'trees'
    QUALIFY row_number() OVER (PARTITION BY label, loan_id ORDER BY badness, reporting_month) = 1
), worst AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY badness, loan_id)::int AS "position"
    FROM foremost
    QUALIFY "position" <= 10
)
SELECT kind, "position", loan_id, reporting_month, score, trust_score, loan_age_months,
       n_delinq_last_12m, days_past_due,
       avg((n_delinq_last_12m = 0)::int) OVER own AS kind_clean_share,
       avg(trust_score) OVER own AS kind_mean_trust,
       avg(if(days_past_due > 0, 1, 0)) OVER own AS kind_past_due_share
FROM worst JOIN feature_matrix USING (loan_id, reporting_month)
WINDOW own AS (PARTITION BY kind)
