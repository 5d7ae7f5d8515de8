-- The alert cycle of ten days, one after the other.  An alert is followed by the day on which it closes.
WITH RECURSIVE days AS (
  SELECT CAST(unnest(generate_series(DATE '2022-01-12', DATE '2022-01-21', INTERVAL 1 DAY)) AS DATE) AS day
), detail AS (
  SELECT CAST(strptime(regexp_extract(file_name, '(\d+)', 1), '%Y%m%d') AS DATE) AS day, string_split(split_part(line, '-', 1), ',') AS ids,
         regexp_replace(trim(replace(substr(line, instr(line, '-') + 1), '-', '')), '\s+>\s+', ' - ', 'g') AS note
  FROM inbox_lines WHERE starts_with(file_name, 'alerts_') AND regexp_matches(line, '^\s+\d{7}')
), fed AS (
  SELECT TRY_CAST(trim(ids[1]) AS BIGINT) AS pm_sk, TRY_CAST(trim(ids[2]) AS BIGINT) AS src_sk, trim(ids[3]) AS pat_acct, note,
         CASE WHEN contains(note, ' -') THEN '277-' || regexp_extract(note, '^(.*) -', 1) END AS code, min(day) AS day
  FROM detail WHERE day IN (FROM days) GROUP BY ALL
), fresh AS (
  SELECT f.* FROM fed f WHERE NOT EXISTS (
    SELECT 1 FROM alerts a WHERE a.pm_sk IS NOT DISTINCT FROM f.pm_sk AND a.src_sk IS NOT DISTINCT FROM f.src_sk AND a.pat_acct IS NOT DISTINCT FROM f.pat_acct
      AND a.note IS NOT DISTINCT FROM f.note AND a.code IS NOT DISTINCT FROM f.code)
), bill_days AS (
  SELECT DISTINCT pm_sk, CAST(created_at AS DATE) AS bill_day FROM billing WHERE created_at IS NOT NULL
), listed_days AS (
  SELECT DISTINCT CAST(strptime(regexp_extract(file_name, '(\d+)', 1), '%Y%m%d') AS DATE) AS day, TRY_CAST(regexp_extract(line, '^(\d+)', 1) AS BIGINT) AS pm_sk
  FROM inbox_lines WHERE starts_with(file_name, 'resolved_') AND regexp_matches(line, '^\d+(\W|$)')
), open_rows AS (
  SELECT row_number() OVER () AS id, pm_sk, effective_date, DATE '2022-01-12' AS since FROM alerts WHERE processed = FALSE
  UNION ALL
  SELECT -row_number() OVER (), f.pm_sk, f.day, f.day FROM fresh f
  WHERE EXISTS (SELECT 1 FROM bill_days b WHERE b.pm_sk = f.pm_sk AND b.bill_day <= f.day)
), closings AS (
  SELECT o.id, o.since,
         (SELECT min(greatest(o.since, b.bill_day)) FROM bill_days b WHERE b.pm_sk = o.pm_sk AND b.bill_day >= o.effective_date AND b.bill_day <= DATE '2022-01-21') AS rebilled_on,
         (SELECT min(l.day) FROM listed_days l WHERE l.pm_sk = o.pm_sk AND l.day >= o.since AND l.day <= DATE '2022-01-21') AS listed_on
  FROM open_rows o
)
SELECT d.day, (SELECT count(*) FROM fresh f WHERE f.day = d.day) AS inserted,
       count(*) FILTER (WHERE rebilled_on = d.day AND (listed_on IS NULL OR rebilled_on <= listed_on)) AS rebilled,
       count(*) FILTER (WHERE listed_on = d.day AND (rebilled_on IS NULL OR listed_on < rebilled_on)) AS listed,
       count(*) FILTER (WHERE since <= d.day AND coalesce(least(rebilled_on, listed_on) > d.day, TRUE)) AS open_alerts
FROM days d LEFT JOIN closings c ON TRUE GROUP BY d.day
