-- The entries of the JSON rule catalogue.
SELECT unnest(from_json(json_extract(file_text, '$.rules'),
    '[{"id": "text", "name": "text", "severity": "text", "fields": ["text"], "logic": "text"}]'),
    max_depth := 2)
FROM pack_documents
WHERE file_name = 'validation_rules.json'
