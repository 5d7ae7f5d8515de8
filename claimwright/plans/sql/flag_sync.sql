-- All closing rules of the flag sync, each reading the original tables.
WITH recent_p AS (
  SELECT * FROM pending WHERE processed = FALSE AND DATE '2022-01-21' - CAST(created_at AS DATE) < 30
), recent_r AS (
  SELECT * FROM rejected WHERE processed = FALSE AND DATE '2022-01-21' - CAST(created_at AS DATE) < 30
), latest_rej AS (
  SELECT cust_id, pat_acct, created_at AS rej_at,
         row_number() OVER (PARTITION BY cust_id, pat_acct ORDER BY created_at DESC, id DESC) AS rn
  FROM rejected
)
SELECT 'pending' AS source, p.id, 'accepted' AS rule, max(c.created_at) - INTERVAL 1 HOUR AS processed_at
FROM recent_p p JOIN accepted c ON c.cust_id = p.cust_id AND c.pat_acct = p.pat_acct GROUP BY p.id
UNION ALL
SELECT 'pending', p.id, 'rejected', l.rej_at - INTERVAL 1 HOUR
FROM recent_p p JOIN latest_rej l ON l.cust_id = p.cust_id AND l.pat_acct = p.pat_acct AND l.rn = 1
WHERE NOT EXISTS (SELECT 1 FROM accepted c WHERE c.cust_id = p.cust_id AND c.pat_acct = p.pat_acct)
  AND EXISTS (SELECT 1 FROM rejected r WHERE r.cust_id = p.cust_id AND r.pat_acct = p.pat_acct
              AND coalesce(r.content['holding_info'], r.content['reject_info']) = p.holding_info)
UNION ALL
SELECT 'rejected', r.id, 'rejected_accepted', max(c.created_at) - INTERVAL 1 HOUR
FROM recent_r r JOIN accepted c ON c.cust_id = r.cust_id AND c.pat_acct = r.pat_acct GROUP BY r.id
