-- Professional claims whose loss date is 1-7 days after line 1's service date, loss date overwritten.
WITH d AS (
  SELECT pm_sk, content,
         CASE WHEN regexp_matches(content['vx_date_of_loss'], '^\d{8}$') THEN CAST(try_strptime(content['vx_date_of_loss'], '%Y%m%d') AS DATE) END AS ld,
         CASE WHEN regexp_matches(content['LX01_service_date'], '^\d{8}$') THEN CAST(try_strptime(content['LX01_service_date'], '%Y%m%d') AS DATE) END AS sd
  FROM pre_billing WHERE content['claim_type'] = '837P'
)
SELECT pm_sk, map_concat(content, MAP {'vx_date_of_loss': content['LX01_service_date']}) AS content
FROM d WHERE ld - sd BETWEEN 1 AND 7
