-- uses: panel_cells
SELECT segment, segment_value, column_name, count(*) AS n_rows,
       count(*) FILTER (missing) AS n_missing, 100 * n_missing / n_rows AS missing_pct
FROM panel_cells UNPIVOT (segment_value FOR segment IN (servicer_name, source_system))
WHERE column_name IN (SELECT column_name FROM panel_cells WHERE missing)
  AND NOT regexp_matches(column_name, '^(next|exception)_')
GROUP BY segment, segment_value, column_name
