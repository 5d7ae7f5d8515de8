-- Diagnosis descriptions for in-scope professional claims that lack them.
WITH scope AS (
  SELECT pm_sk, replace(replace(content['diagnoses'], '.', ''), ' ', '') AS codes
  FROM pre_billing
  WHERE status IN ('PB', 'W') AND content['claim_type'] = '837P'
    AND cust_id NOT IN (9999, 9990, 710, 742, 739, 745) AND NOT map_contains(content, 'dx_code_desc')
), pieces AS (
  SELECT DISTINCT pm_sk, code FROM (SELECT pm_sk, unnest(string_split(codes, ',')) AS code FROM scope) WHERE code <> ''
), pairs AS (
  SELECT p.pm_sk, replace(upper(string_agg(i.code || '|' || i.info, '@' ORDER BY i.code)), '''', '') AS dx
  FROM pieces p JOIN icd_codes i ON i.code = p.code
  WHERE i.info IS NOT NULL
  GROUP BY p.pm_sk
)
SELECT s.pm_sk, s.codes, pairs.dx AS dx_code_desc, pairs.dx IS NOT NULL AS matched
FROM scope s LEFT JOIN pairs ON pairs.pm_sk = s.pm_sk
