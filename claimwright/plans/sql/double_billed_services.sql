-- Services that stand on more than one claim of an account.
WITH keys AS (
  SELECT pm_sk, cust_id, split_part(pat_acct, '/', 1) AS account, content, unnest(map_keys(content)) AS k FROM pre_billing WHERE pat_acct IS NOT NULL
), lines AS (
  SELECT pm_sk, cust_id, account, content[k] AS day, upper(trim(content[replace(k, '_service_date', '_procedure_code')])) AS procedure_code,
         coalesce(TRY_CAST(content[replace(k, '_service_date', '_charge')] AS DECIMAL(18,2)), 0) AS charge
  FROM keys WHERE regexp_full_match(k, 'LX\d{2,3}_service_date')
), dated AS (
  SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS service_date FROM lines WHERE regexp_full_match(day, '\d{8}') AND procedure_code <> ''
), grouped AS (
  SELECT *, min(pm_sk) OVER (PARTITION BY cust_id, account, service_date, procedure_code) AS lowest FROM dated WHERE service_date IS NOT NULL
)
SELECT cust_id, account, service_date, procedure_code, list_sort(list(DISTINCT pm_sk)) AS claims,
       count(DISTINCT pm_sk) FILTER (WHERE pm_sk IN (SELECT pm_sk FROM billing)) AS billed_claims, count(*) AS lines,
       CAST(sum(charge) AS DECIMAL(28,2)) AS charges, CAST(sum(CASE WHEN pm_sk > lowest THEN charge ELSE 0 END) AS DECIMAL(28,2)) AS repeated_charges
FROM grouped GROUP BY cust_id, account, service_date, procedure_code HAVING count(DISTINCT pm_sk) > 1
