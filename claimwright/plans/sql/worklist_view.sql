-- Review view of the held-bill worklist.
WITH wl AS (
  SELECT p.* REPLACE (CASE WHEN contains(lower(p.notes), 'auto-hold') THEN NULL ELSE p.notes END AS notes)
  FROM pending p
  WHERE p.processed = FALSE AND DATE '2022-01-21' - CAST(p.created_at AS DATE) < 30
    AND NOT EXISTS (SELECT 1 FROM accepted c WHERE c.cust_id = p.cust_id AND c.pat_acct = p.pat_acct)
    AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.cust_id = p.cust_id AND r.pat_acct = p.pat_acct)
    AND length(regexp_replace(p.content['patient_zip'], '\D', '', 'g')) IN (5, 9)
    AND p.content['patient_state'] <> 'PR'
    AND p.content['patient_city'] NOT IN ('HERMOSILLO', 'SINGAPORE', 'SINGPORE', 'LIMA', 'NEWTONKITTY')
)
SELECT id, CAST(created_at AS DATE) AS created_date, content['claim_type'] AS claim_type, cust_id, pat_acct,
       coalesce(gross_charges, CAST(round(TRY_CAST(content['total_charges'] AS DECIMAL(18,2))) AS DECIMAL(18,2))) AS total_charges,
       coalesce(nullif(notes, ''), nullif(content['holding_info'], ''), content['reject_info'], content['hodling_info']) AS hold_reason,
       content['billing_provider_taxid'] AS billing_provider_taxid,
       concat(coalesce(content['patient_addr1'], ''), ', ', coalesce(content['patient_addr2'], ''), ', ',
              coalesce(content['patient_city'], ''), ', ', coalesce(content['patient_state'], ''), ' ', coalesce(content['patient_zip'], '')) AS patient_address,
       content['facility'] AS facility, content['facility_npi'] AS facility_npi,
       concat(coalesce(content['facility_addr1'], ''), ', ', coalesce(content['facility_addr2'], ''), ', ',
              coalesce(content['facility_city'], ''), ', ', coalesce(content['facility_state'], ''), ' ', coalesce(content['facility_zip'], '')) AS facility_address,
       content['holding_flag'] AS holding_flag, content['reject_flag'] AS reject_flag,
       CAST(DATE '2022-01-21' - CAST(created_at AS DATE) AS INTEGER) AS aging
FROM wl
