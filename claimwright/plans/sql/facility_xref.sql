-- Distinct incoming facility names on facility holds with NPI and a per-name row count.
WITH wl AS (
  SELECT p.* REPLACE (CASE WHEN contains(lower(p.notes), 'auto-hold') THEN NULL ELSE p.notes END AS notes)
  FROM pending p
  WHERE p.processed = FALSE AND DATE '2022-01-21' - CAST(p.created_at AS DATE) < 30
    AND NOT EXISTS (SELECT 1 FROM accepted c WHERE c.cust_id = p.cust_id AND c.pat_acct = p.pat_acct)
    AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.cust_id = p.cust_id AND r.pat_acct = p.pat_acct)
    AND length(regexp_replace(p.content['patient_zip'], '\D', '', 'g')) IN (5, 9)
    AND p.content['patient_state'] <> 'PR'
    AND p.content['patient_city'] NOT IN ('HERMOSILLO', 'SINGAPORE', 'SINGPORE', 'LIMA', 'NEWTONKITTY')
), held AS (
  SELECT cust_id, content['facility'] AS incoming_name, content['facility_npi'] AS facility_npi,
         count(*) OVER (PARTITION BY content['facility']) AS n
  FROM wl
  WHERE regexp_matches(coalesce(nullif(notes, ''), nullif(content['holding_info'], ''), content['reject_info'], content['hodling_info']), 'facility name', 'i')
)
SELECT DISTINCT cust_id, incoming_name, '' AS canonical_name, facility_npi, n FROM held
