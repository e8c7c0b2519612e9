-- uses: classified_lines
SELECT file_name, line_no, line_text, outcome AS reason
FROM classified_lines
WHERE outcome NOT IN ('ACCEPTED', 'SKIPPED')
