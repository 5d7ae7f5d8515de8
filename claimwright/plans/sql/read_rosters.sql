-- Provider roster rows of the three layouts, cleaned.
WITH r AS (
  SELECT file_name, line_no, loaded_at,
         CAST(regexp_extract(file_name, '^(\d{3})_', 1) AS INTEGER) AS cust_id,
         lower(regexp_extract(file_name, '^\d{3}_([A-Za-z])_', 1)) AS layout,
         string_split(line, '|') AS pf, string_split(line, ',') AS cf
  FROM inbox_lines
  WHERE regexp_matches(file_name, '^\d{3}_[A-Za-z]_') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT file_name, line_no, cust_id, layout,
         CASE WHEN layout = 'b' THEN cf[len(cf) - 2] ELSE pf[1] END AS taxid,
         CASE WHEN layout = 'b' THEN CASE WHEN len(cf) > 3 THEN array_to_string(cf[1:len(cf) - 3], ',') END ELSE pf[2] END AS provider,
         CASE WHEN layout = 'b' THEN cf[len(cf) - 1] WHEN layout = 'a' THEN pf[3] END AS npi,
         CASE WHEN layout = 'a' THEN pf[4] END AS addr,
         CASE WHEN layout = 'a' THEN pf[5] END AS phone,
         CASE WHEN layout = 'b' THEN cf[len(cf)] END AS taxonomy
  FROM r WHERE NOT (layout = 'b' AND line_no = 1)
)
SELECT file_name, line_no, cust_id, layout,
       nullif(replace(regexp_replace(taxid, '^\s+|\s+$', '', 'g'), '-', ''), '') AS billing_provider_taxid,
       nullif(regexp_replace(regexp_replace(provider, '^\s+|\s+$', '', 'g'), '[,''-]', '', 'g'), '') AS billing_provider,
       nullif(regexp_replace(npi, '^\s+|\s+$', '', 'g'), '') AS billing_provider_npi,
       nullif(replace(regexp_replace(addr, '^\s+|\s+$', '', 'g'), '-', ''), '') AS billing_provider_addr,
       nullif(regexp_replace(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '[()\- ]', '', 'g'), '') AS billing_provider_phone,
       nullif(regexp_replace(taxonomy, '^\s+|\s+$', '', 'g'), '') AS billing_provider_taxonomy
FROM f
