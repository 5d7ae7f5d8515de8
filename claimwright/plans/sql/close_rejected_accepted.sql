-- Recent open rejected bills whose account was accepted, closed an hour before the latest acceptance.
SELECT r.id, max(c.created_at) - INTERVAL 1 HOUR AS processed_at
FROM rejected r JOIN accepted c ON c.cust_id = r.cust_id AND c.pat_acct = r.pat_acct
WHERE r.processed = FALSE AND DATE '2022-01-21' - CAST(r.created_at AS DATE) < 30
GROUP BY r.id
