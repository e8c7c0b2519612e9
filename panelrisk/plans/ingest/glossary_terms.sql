WITH lines AS (
    SELECT unnest(texts) AS line, generate_subscripts(texts, 1)::int AS line_no
    FROM (SELECT string_split(file_text, chr(10)) AS texts
          FROM pack_documents WHERE file_name = 'data_dictionary.md')
), cells AS (
    SELECT unnest(regexp_extract(line, '^\|\s*([a-z_0-9]+)\s*\|\s*(.+?)\s*\|',
                                 ['field', 'definition'])), line_no
    FROM lines
)
SELECT * FROM cells WHERE field != '' QUALIFY line_no = max(line_no) OVER (PARTITION BY field)
