-- Distinct provider names, NPIs, addresses and phones per customer and enrolled tax id.
WITH rr AS (
  SELECT file_name, line_no, loaded_at,
         CAST(regexp_extract(file_name, '^(\d{3})_', 1) AS INTEGER) AS cust_id,
         lower(regexp_extract(file_name, '^\d{3}_([A-Za-z])_', 1)) AS layout,
         string_split(line, '|') AS pf, string_split(line, ',') AS cf
  FROM inbox_lines
  WHERE regexp_matches(file_name, '^\d{3}_[A-Za-z]_') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), enrolled AS (
  SELECT DISTINCT nullif(replace(regexp_replace(CASE WHEN layout = 'b' THEN cf[len(cf) - 2] ELSE pf[1] END, '^\s+|\s+$', '', 'g'), '-', ''), '') AS taxid FROM rr WHERE NOT (layout = 'b' AND line_no = 1)
), c AS (
  SELECT DISTINCT p.cust_id, p.content['billing_provider_taxid'] AS taxid, p.content['billing_provider'] AS name,
         p.content['billing_provider_npi'] AS npi,
         concat(coalesce(p.content['billing_provider_addr1'], ''), ', ', coalesce(p.content['billing_provider_city'], ''), ', ',
                coalesce(p.content['billing_provider_state'], ''), ' ', coalesce(p.content['billing_provider_zip'], '')) AS addr,
         nullif(p.content['billing_provider_phone'], '') AS phone
  FROM pre_billing p
  WHERE p.content['billing_provider_taxid'] IN (SELECT taxid FROM enrolled)
)
SELECT cust_id, taxid AS billing_provider_taxid,
       string_agg(DISTINCT name, ';  ' ORDER BY name) AS billing_provider,
       string_agg(DISTINCT npi, '; ' ORDER BY npi) AS billing_provider_npi,
       string_agg(DISTINCT addr, ';   ' ORDER BY addr) AS billing_provider_addr,
       string_agg(DISTINCT phone, '; ' ORDER BY phone) AS billing_provider_phone
FROM c GROUP BY ALL
