WITH files AS (
    SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM tape_lines
    GROUP BY file_name
    UNION ALL
    SELECT file_name, file_text FROM pack_documents
)
SELECT file_name, strlen(content) AS n_bytes, sha256(content) AS sha256 FROM files
