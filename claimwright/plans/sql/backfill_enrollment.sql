-- Roster rows with missing NPI, address and phone filled from the customer's own claims.
WITH rr AS (
  SELECT file_name, line_no, loaded_at,
         CAST(regexp_extract(file_name, '^(\d{3})_', 1) AS INTEGER) AS cust_id,
         lower(regexp_extract(file_name, '^\d{3}_([A-Za-z])_', 1)) AS layout,
         string_split(line, '|') AS pf, string_split(line, ',') AS cf
  FROM inbox_lines
  WHERE regexp_matches(file_name, '^\d{3}_[A-Za-z]_') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), rows AS (
  SELECT file_name, line_no, cust_id, nullif(replace(regexp_replace(CASE WHEN layout = 'b' THEN cf[len(cf) - 2] ELSE pf[1] END, '^\s+|\s+$', '', 'g'), '-', ''), '') AS taxid,
         nullif(regexp_replace(CASE WHEN layout = 'b' THEN cf[len(cf) - 1] WHEN layout = 'a' THEN pf[3] END, '^\s+|\s+$', '', 'g'), '') AS npi,
         nullif(replace(regexp_replace(CASE WHEN layout = 'a' THEN pf[4] END, '^\s+|\s+$', '', 'g'), '-', ''), '') AS addr,
         nullif(regexp_replace(regexp_replace(CASE WHEN layout = 'a' THEN pf[5] END, '^\s+|\s+$', '', 'g'), '[()\- ]', '', 'g'), '') AS phone
  FROM rr WHERE NOT (layout = 'b' AND line_no = 1)
), c AS (
  SELECT DISTINCT p.cust_id, p.content['billing_provider_taxid'] AS taxid, p.content['billing_provider'] AS name,
         p.content['billing_provider_npi'] AS npi,
         concat(coalesce(p.content['billing_provider_addr1'], ''), ', ', coalesce(p.content['billing_provider_city'], ''), ', ',
                coalesce(p.content['billing_provider_state'], ''), ' ', coalesce(p.content['billing_provider_zip'], '')) AS addr,
         nullif(p.content['billing_provider_phone'], '') AS phone
  FROM pre_billing p
), prof AS (
  SELECT cust_id, taxid,
         string_agg(DISTINCT npi, '; ' ORDER BY npi) AS npi,
         string_agg(DISTINCT addr, ';   ' ORDER BY addr) AS addr,
         string_agg(DISTINCT phone, '; ' ORDER BY phone) AS phone
  FROM c GROUP BY ALL
)
SELECT r.file_name, r.line_no, r.cust_id, r.taxid AS billing_provider_taxid,
       coalesce(r.npi, prof.npi) AS billing_provider_npi,
       coalesce(r.addr, prof.addr) AS billing_provider_addr,
       coalesce(r.phone, prof.phone) AS billing_provider_phone
FROM rows r LEFT JOIN prof ON prof.cust_id = r.cust_id AND prof.taxid = r.taxid
