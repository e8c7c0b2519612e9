-- Every text in the two time columns that is a readable time, and the time it stands for.
SELECT text, try_cast(text AS timestamp) AS moment
FROM (SELECT last_updated_at AS text FROM loan_months
      UNION SELECT update_timestamp FROM servicer_updates)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND year(moment) > 0
