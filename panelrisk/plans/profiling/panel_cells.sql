-- One row per record and column: a numeric column's value is `number`, any other's is `text`.
WITH numbers AS (
    SELECT record_id, columns('index$|_months$|balance$|rate$|due$|flag$|required$')::double
    FROM loan_months
), texts AS (
    SELECT record_id, loan_id, columns('(?:_month|band|state|purpose|type|name|status|_at|system)$')
    FROM loan_months
), cells AS (
    SELECT record_id, column_name, true AS is_numeric, number, NULL AS text
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (columns(* EXCLUDE record_id)))
    UNION ALL
    SELECT record_id, column_name, false, NULL, text
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (columns(* EXCLUDE record_id)))
)
SELECT cells.*, number IS NULL AND text IS NULL AS missing, loan_id, reporting_month,
       if(reporting_month <= '2025-06', 'train', 'test') AS period, servicer_name, source_system
FROM cells JOIN loan_months USING (record_id)
