-- uses: panel_cells
SELECT period, column_name,
       row_number() OVER (PARTITION BY period, column_name ORDER BY count(*) DESC, text)::int
           AS "position",
       text AS top_value, count(*) AS n_rows
FROM panel_cells
WHERE text IS NOT NULL
GROUP BY period, column_name, text
QUALIFY "position" <= 5
