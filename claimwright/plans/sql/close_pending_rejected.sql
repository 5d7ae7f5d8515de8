-- Recent open held bills never accepted whose account was rejected for the same reason.
WITH latest AS (
  SELECT cust_id, pat_acct, created_at AS rej_at,
         row_number() OVER (PARTITION BY cust_id, pat_acct ORDER BY created_at DESC, id DESC) AS rn
  FROM rejected
)
SELECT p.id, l.rej_at - INTERVAL 1 HOUR AS processed_at
FROM pending p JOIN latest l ON l.cust_id = p.cust_id AND l.pat_acct = p.pat_acct AND l.rn = 1
WHERE p.processed = FALSE AND DATE '2022-01-21' - CAST(p.created_at AS DATE) < 30
  AND NOT EXISTS (SELECT 1 FROM accepted c WHERE c.cust_id = p.cust_id AND c.pat_acct = p.pat_acct)
  AND EXISTS (SELECT 1 FROM rejected r WHERE r.cust_id = p.cust_id AND r.pat_acct = p.pat_acct
              AND coalesce(r.content['holding_info'], r.content['reject_info']) = p.holding_info)
