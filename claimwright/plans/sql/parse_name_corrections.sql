-- Last-name fixes of the correction log, the last line per claim id winning.
WITH n AS (
  SELECT regexp_extract(line, '^(\d+) \| ', 1) AS id,
         regexp_replace(regexp_extract(line, 'changed to (.*)\)', 1), '^\s+|\s+$', '', 'g') AS last_name,
         loaded_at, file_name, line_no
  FROM inbox_lines
  WHERE starts_with(file_name, 'corrections_') AND regexp_matches(line, '^\d+ \| ') AND regexp_matches(line, 'changed to .*\)')
), ok AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
  FROM n WHERE NOT contains(last_name, '[')
)
SELECT CAST(id AS BIGINT) AS pm_sk, last_name FROM ok WHERE rn = 1
