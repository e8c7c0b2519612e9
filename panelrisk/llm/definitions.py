"""Reference implementations of the exact queries in DuckDB SQL, not designed to scale.

The tests check the Spark plans in `queries.py` against these. Where a query also returns model
output, its reference SQL covers only the other columns.
"""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DEDUP_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) = 1 AS kept,
       sha256(content) AS text_sha256
FROM squeezed
"""

LINE_DEDUP_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split),
keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")},
                             '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key)
              AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
"""

LICENSE_BASE_PHRASES_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")},
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
found AS (
    SELECT row_no, place,
           CASE WHEN [word, lead(word) OVER onward] = ['cc', 'by'] THEN 'cc-by'
                ELSE CASE concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward)
                     WHEN 'general public license' THEN 'gpl'
                     WHEN 'all rights reserved' THEN 'reserved' END END AS label
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
    QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (row_no)
GROUP BY row_no, doc_id
"""

UNIGRAM_SCORES_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           -- CRC-32, a bit at a time: each digit is fed in, followed by seven empty steps.
           coalesce(xor(4294967295, list_reduce(
               list_prepend(4294967295, flatten(list_transform(
                   string_split(doc_id::VARCHAR, ''),
                   lambda d: [ascii(d)::BIGINT, 0, 0, 0, 0, 0, 0, 0]))),
               lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384)))
               % 7 = 2, false) AS held_out,
           list_append(regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")},
                                          '[^\x20\x09-\x0D]+'), '') AS parts
    FROM documents),
tokens AS MATERIALIZED (SELECT row_no, doc_id, held_out, unnest(parts) AS token FROM split),
counts AS MATERIALIZED (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
"""
