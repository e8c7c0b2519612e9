-- Each loan-month's contributions by size, with its default probability.
-- uses: tree_attributions
SELECT loan_id, reporting_month, feature, contribution, 1 / (1 + exp(-margin)) AS prob_default_12m,
       row_number() OVER (PARTITION BY loan_id, reporting_month
                          ORDER BY round(abs(contribution), 9) DESC, feature)::int AS place
FROM tree_attributions
