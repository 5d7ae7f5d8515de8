-- Loss date against the first service date: pass, clamp (1-7 days later), error, invalid.
WITH s AS (
  SELECT pm_sk, content['vx_date_of_loss'] AS loss,
         CASE WHEN content['claim_type'] = '837P' THEN content['LX01_service_date'] ELSE content['LX001_service_date'] END AS svc
  FROM pre_billing
), d AS (
  SELECT *,
         CASE WHEN regexp_matches(loss, '^\d{8}$') THEN CAST(try_strptime(loss, '%Y%m%d') AS DATE) END AS ld,
         CASE WHEN regexp_matches(svc, '^\d{8}$') THEN CAST(try_strptime(svc, '%Y%m%d') AS DATE) END AS sd
  FROM s
), o AS (
  SELECT *, CASE WHEN ld IS NULL OR sd IS NULL THEN 'invalid' WHEN ld - sd <= 0 THEN 'pass'
                 WHEN ld - sd <= 7 THEN 'clamp' ELSE 'error' END AS outcome
  FROM d
)
SELECT pm_sk, outcome, CAST(ld - sd AS INTEGER) AS days,
       CASE WHEN outcome = 'clamp' THEN svc ELSE loss END AS new_loss_date
FROM o
