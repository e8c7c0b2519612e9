-- uses: target_folds
SELECT loan_id, reporting_month,
       row_number() OVER (ORDER BY md5(loan_id || '|' || reporting_month || '|42'),
                                   loan_id, reporting_month)::int AS "position",
       label
FROM target_folds
WHERE target = 'default_12m' AND fold != 'train'
QUALIFY "position" <= 6000
