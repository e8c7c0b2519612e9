-- uses: panel_cells
WITH numbers AS (
    SELECT record_id, column_name, number, place
    FROM panel_cells
    JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE loan_months))
        USING (column_name)
    WHERE number IS NOT NULL
)
SELECT a.column_name AS feature_a, b.column_name AS feature_b, count(*) AS n_rows,
       abs(corr(a.number, b.number)) AS abs_corr
FROM numbers a JOIN numbers b ON a.record_id = b.record_id AND a.place < b.place
GROUP BY feature_a, feature_b
HAVING min(a.number) < max(a.number) AND min(b.number) < max(b.number)
ORDER BY round(abs_corr, 9) DESC, feature_a, feature_b
LIMIT 15
