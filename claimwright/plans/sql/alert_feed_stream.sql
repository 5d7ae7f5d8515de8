-- Distinct feed alerts with owner and feed date of their first occurrence.
WITH parsed AS (
  WITH f AS (
    SELECT file_name, line_no, line, regexp_matches(line, '^\s+\d{7}') AS is_detail
    FROM inbox_lines WHERE starts_with(file_name, 'alerts_')
  ),
  h AS (
    SELECT *, last_value(CASE WHEN NOT is_detail THEN regexp_replace(line, '^\s+|\s+$', '', 'g') END IGNORE NULLS)
                OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS assigned
    FROM f
  ),
  d AS (
    SELECT file_name, line_no, assigned,
           string_split(split_part(line, '-', 1), ',') AS ids,
           regexp_replace(regexp_replace(replace(substr(line, instr(line, '-') + 1), '-', ''), '^\s+|\s+$', '', 'g'),
                          '\s+>\s+', ' - ', 'g') AS note
    FROM h WHERE is_detail
  )
  SELECT file_name, line_no, CAST(strptime(regexp_extract(file_name, '(\d+)', 1), '%Y%m%d') AS DATE) AS feed_date,
         assigned,
         TRY_CAST(trim(ids[1]) AS BIGINT) AS pm_sk, TRY_CAST(trim(ids[2]) AS BIGINT) AS src_sk, trim(ids[3]) AS pat_acct,
         note,
         CASE WHEN contains(note, ' -') THEN '277-' || regexp_extract(note, '^(.*) -', 1) END AS code
  FROM d
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pm_sk, src_sk, pat_acct, note, code
                               ORDER BY feed_date, file_name, line_no) AS rn
  FROM parsed
)
SELECT pm_sk, src_sk, pat_acct, note, code, assigned, feed_date AS first_feed_date FROM ranked WHERE rn = 1
