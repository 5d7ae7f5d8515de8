-- Items opened, closed and open per source and day, each day compared with all items.
WITH stored AS (
  SELECT 'pending' AS source, created_at, processed, processed_at FROM pending
  UNION ALL SELECT 'rejected', created_at, processed, processed_at FROM rejected
  UNION ALL SELECT 'alerts', created_at, processed, processed_at FROM alerts
), items AS (
  SELECT source, CAST(created_at AS DATE) AS o, CASE WHEN processed THEN greatest(CAST(processed_at AS DATE), CAST(created_at AS DATE)) END AS c
  FROM stored WHERE created_at IS NOT NULL AND (processed = FALSE OR (processed AND processed_at IS NOT NULL))
), days AS (
  SELECT s.source, CAST(d.day AS DATE) AS day FROM (VALUES ('pending'), ('rejected'), ('alerts')) s(source),
         generate_series(DATE '2019-01-01', DATE '2022-01-21', INTERVAL 1 DAY) d(day)
)
SELECT d.source, d.day, count(*) FILTER (WHERE o = day) AS opened, count(*) FILTER (WHERE c = day) AS closed,
       count(*) FILTER (WHERE o <= day AND (c IS NULL OR c > day)) AS open_items,
       date_diff('day', min(o) FILTER (WHERE o <= day AND (c IS NULL OR c > day)), day) AS oldest_days
FROM days d LEFT JOIN items i ON i.source = d.source GROUP BY d.source, d.day
