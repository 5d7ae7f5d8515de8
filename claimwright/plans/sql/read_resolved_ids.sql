-- Distinct claim ids that open a line of a resolved list.
SELECT DISTINCT CAST(regexp_extract(line, '^(\d+)', 1) AS BIGINT) AS pm_sk
FROM inbox_lines
WHERE starts_with(file_name, 'resolved_') AND regexp_matches(line, '^\d+(\W|$)')
