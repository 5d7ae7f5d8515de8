-- Roster rows with the current name of their client.
WITH rosters AS (
  SELECT file_name, line_no, line, CAST(regexp_extract(file_name, '^(\d{3})_', 1) AS INT) AS cust_id, lower(file_name[5]) AS layout
  FROM inbox_lines WHERE regexp_matches(file_name, '^\d{3}_[A-Za-z]_') AND trim(line) <> ''
), names AS (
  SELECT cust_id, cust_name FROM lookups WHERE kind = 'customer' QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY entry_no DESC) = 1
)
SELECT file_name, line_no, r.cust_id,
       nullif(trim(replace(CASE WHEN layout = 'b' THEN string_split(line, ',')[-3] ELSE split_part(line, '|', 1) END, '-', '')), '') AS billing_provider_taxid, cust_name
FROM rosters r LEFT JOIN names n ON n.cust_id = r.cust_id WHERE NOT (layout = 'b' AND line_no = 1)
