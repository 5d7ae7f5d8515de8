-- Every payload key of claims, held and rejected bills.
WITH rows AS (
  SELECT 'pre_billing' AS source, content, created_at FROM pre_billing
  UNION ALL SELECT 'pending', content, created_at FROM pending
  UNION ALL SELECT 'rejected', content, created_at FROM rejected
), entries AS (
  SELECT source, created_at, unnest(map_entries(content), recursive := true) FROM rows
)
SELECT source, key, count(*) AS present, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS blanks, count(DISTINCT value) AS distinct_values,
       CAST(min(created_at) AS DATE) AS first_seen, CAST(max(created_at) AS DATE) AS last_seen
FROM entries GROUP BY source, key
