-- Enrollment rows from the three roster layouts with NPI, address and phone backfilled from claims.
WITH rows AS (
  WITH r AS (
    SELECT file_name, line_no, loaded_at,
           CAST(regexp_extract(file_name, '^(\d{3})_', 1) AS INTEGER) AS cust_id,
           lower(regexp_extract(file_name, '^\d{3}_([A-Za-z])_', 1)) AS layout,
           string_split(line, '|') AS pf, string_split(line, ',') AS cf
    FROM inbox_lines
    WHERE regexp_matches(file_name, '^\d{3}_[A-Za-z]_') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
  ), f AS (
    SELECT file_name, line_no, loaded_at, cust_id, layout,
           CASE WHEN layout = 'b' THEN cf[len(cf) - 2] ELSE pf[1] END AS taxid,
           CASE WHEN layout = 'b' THEN CASE WHEN len(cf) > 3 THEN array_to_string(cf[1:len(cf) - 3], ',') END ELSE pf[2] END AS provider,
           CASE WHEN layout = 'b' THEN cf[len(cf) - 1] WHEN layout = 'a' THEN pf[3] END AS npi,
           CASE WHEN layout = 'a' THEN pf[4] END AS addr,
           CASE WHEN layout = 'a' THEN pf[5] END AS phone,
           CASE WHEN layout = 'b' THEN cf[len(cf)] END AS taxonomy
    FROM r WHERE NOT (layout = 'b' AND line_no = 1)
  )
  SELECT file_name, line_no, loaded_at, cust_id, layout,
         nullif(replace(regexp_replace(taxid, '^\s+|\s+$', '', 'g'), '-', ''), '') AS billing_provider_taxid,
         nullif(regexp_replace(regexp_replace(provider, '^\s+|\s+$', '', 'g'), '[,''-]', '', 'g'), '') AS billing_provider,
         nullif(regexp_replace(npi, '^\s+|\s+$', '', 'g'), '') AS billing_provider_npi,
         nullif(replace(regexp_replace(addr, '^\s+|\s+$', '', 'g'), '-', ''), '') AS billing_provider_addr,
         nullif(regexp_replace(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '[()\- ]', '', 'g'), '') AS billing_provider_phone,
         nullif(regexp_replace(taxonomy, '^\s+|\s+$', '', 'g'), '') AS billing_provider_taxonomy
  FROM f
), ab AS (
  SELECT DISTINCT cust_id, billing_provider_taxid, billing_provider, billing_provider_npi, billing_provider_addr,
         billing_provider_phone, billing_provider_taxonomy
  FROM rows WHERE layout IN ('a', 'b')
), c AS (
  SELECT cust_id, billing_provider_taxid, billing_provider, billing_provider_npi, billing_provider_addr,
         billing_provider_phone, billing_provider_taxonomy
  FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, billing_provider_taxid
                                     ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
        FROM rows WHERE layout = 'c')
  WHERE rn = 1
), er AS (
  SELECT * FROM ab UNION ALL SELECT * FROM c
), claims AS (
  SELECT DISTINCT p.cust_id, p.content['billing_provider_taxid'] AS taxid,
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
  FROM claims GROUP BY ALL
)
SELECT er.cust_id, er.billing_provider_taxid, er.billing_provider,
       coalesce(er.billing_provider_npi, prof.npi) AS billing_provider_npi,
       coalesce(er.billing_provider_addr, prof.addr) AS billing_provider_addr,
       coalesce(er.billing_provider_phone, prof.phone) AS billing_provider_phone,
       er.billing_provider_taxonomy
FROM er LEFT JOIN prof ON prof.cust_id = er.cust_id AND prof.taxid = er.billing_provider_taxid
