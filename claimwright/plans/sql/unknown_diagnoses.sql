-- In-scope professional claims none of whose diagnosis codes has a known description.
WITH scope AS (
  SELECT pm_sk, replace(replace(content['diagnoses'], '.', ''), ' ', '') AS codes
  FROM pre_billing
  WHERE status IN ('PB', 'W') AND content['claim_type'] = '837P'
    AND cust_id NOT IN (9999, 9990, 710, 742, 739, 745) AND NOT map_contains(content, 'dx_code_desc')
)
SELECT pm_sk, codes FROM scope s
WHERE NOT EXISTS (
  SELECT 1 FROM icd_codes i
  WHERE i.info IS NOT NULL AND list_contains(string_split(s.codes, ','), i.code)
)
