-- Per claim: largest customer, largest account, date of the latest bill.
SELECT pm_sk, max(cust_id) AS cust_id, max(pat_acct) AS pat_acct, CAST(max(created_at) AS DATE) AS bill_date
FROM billing
GROUP BY pm_sk
