-- Tax ids that bill for a client but stand on none of its rosters.
WITH enrolled AS (
  SELECT DISTINCT CAST(file_name[1:3] AS INT) AS cust_id,
         regexp_replace(CASE WHEN lower(file_name[5]) = 'b' THEN string_split(line, ',')[-3] ELSE split_part(line, '|', 1) END, '[^0-9]', '', 'g') AS digits
  FROM inbox_lines WHERE regexp_matches(file_name, '^\d{3}_[A-Za-z]_') AND NOT (lower(file_name[5]) = 'b' AND line_no = 1)
), rosters AS (
  SELECT DISTINCT cust_id, repeat('0', 9 - length(digits)) || digits AS taxid FROM enrolled WHERE digits <> ''
), billed AS (
  SELECT cust_id, created_at, content['total_charges'] AS total, regexp_replace(content['billing_provider_taxid'], '[^0-9]', '', 'g') AS digits FROM pre_billing
), gaps AS (
  SELECT cust_id, repeat('0', 9 - length(digits)) || digits AS taxid, count(*) AS claims,
         CAST(sum(coalesce(TRY_CAST(total AS DECIMAL(18,2)), 0)) AS DECIMAL(28,2)) AS charges, CAST(max(created_at) AS DATE) AS last_claim
  FROM billed WHERE digits <> '' GROUP BY 1, 2
)
SELECT cust_id, taxid, (SELECT trim(arg_max(cust_name, entry_no)) FROM lookups l WHERE l.kind = 'customer' AND l.cust_id = g.cust_id) AS cust_name,
       claims, charges, last_claim, taxid IN (SELECT taxid FROM rosters) AS enrolled_elsewhere
FROM gaps g WHERE NOT EXISTS (SELECT 1 FROM rosters r WHERE r.cust_id = g.cust_id AND r.taxid = g.taxid)
