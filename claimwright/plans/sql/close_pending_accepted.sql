-- Recent open held bills whose account was accepted, closed an hour before the latest acceptance.
SELECT p.id, max(c.created_at) - INTERVAL 1 HOUR AS processed_at
FROM pending p JOIN accepted c ON c.cust_id = p.cust_id AND c.pat_acct = p.pat_acct
WHERE p.processed = FALSE AND DATE '2022-01-21' - CAST(p.created_at AS DATE) < 30
GROUP BY p.id
