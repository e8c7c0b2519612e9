WITH notes AS (
    SELECT DISTINCT note_id, bundle, coalesce(note_text, '') AS note,
           translate(note, chr(8209) || chr(8211) || chr(160) || chr(8239), '--  ') AS plain
    FROM reviewer_notes
), claims AS (
    SELECT note_id, unnest(found) AS claim, generate_subscripts(found, 1) AS place
    FROM (SELECT note_id, regexp_extract_all(regexp_replace(
              regexp_replace(replace(plain, ',', ''),
                  '\w*_\w*|DPD\d\d|R0\d\d|LN\w+|\d{4}-\d\d|\b\d+[- ]?m(o(nth)?s?)?\b', ' ', 'g'),
              '(\d)-', '\1 ', 'g'), '-?\d+(?:\.\d+)?') AS found
          FROM notes)
), facts AS (
    SELECT note_id, unnest(list_concat(
               [bundle.days_past_due, bundle.prob_default_12m, bundle.trust_score,
                bundle.anomaly_score], [d.shap FOR d IN bundle.top_drivers])) AS fact
    FROM notes
), roundings AS (
    SELECT note_id,
           unnest([floor(fact * scale + 0.5 + 1e-9), ceil(fact * scale - 0.5 - 1e-9)]) / scale
               AS value
    FROM (SELECT *, 10 ^ unnest([0, 1, 2, 3, 5 - floor(log10(abs(nullif(fact, 0))))]) AS scale
          FROM facts)
), unsupported AS (
    SELECT note_id, array_to_string(list(claim ORDER BY place)[:10], ',') AS numbers
    FROM claims ANTI JOIN roundings
        ON roundings.note_id = claims.note_id AND abs(claim::double - value) <= 1e-6
    GROUP BY note_id
), verdicts AS (
    SELECT note_id,
           if(regexp_full_match(plain, '\s*'), '<EMPTY_OUTPUT>', coalesce(numbers, ''))
               AS unmatched_numbers,
           coalesce(array_to_string(list_sort(list_distinct([
               id FOR id IN regexp_extract_all(note, 'R0\d\d')
               IF list_contains(bundle.rules_fired, id) IS NOT TRUE])), ','), '')
               AS unmatched_rule_ids
    FROM notes LEFT JOIN unsupported USING (note_id)
)
SELECT note_id, unmatched_numbers || unmatched_rule_ids = '' AS grounded, unmatched_numbers,
       unmatched_rule_ids
FROM verdicts
