-- uses: feature_cells
WITH worths AS (
    SELECT loan_id, reporting_month, feature,
           sum(coalesce(weight * if(category = '', (number - center) / spread,
                                    (text = category)::int), 0)) AS worth
    FROM feature_cells JOIN model_weights USING (feature)
    WHERE model_name = 'prepay_12m'
    GROUP BY ALL
), margins AS (
    SELECT *, sum(worth) OVER (PARTITION BY loan_id, reporting_month) AS margin FROM worths
)
SELECT loan_id, reporting_month, feature, worth - avg(worth) OVER own AS contribution,
       avg(margin) OVER own AS base_margin, margin
FROM margins
WHERE feature != 'intercept'
WINDOW own AS (PARTITION BY feature)
