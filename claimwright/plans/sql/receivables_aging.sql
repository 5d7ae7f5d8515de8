-- What accounts owe per client and age of their latest bill.
WITH latest AS (
  SELECT * FROM billing WHERE bill_sent_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY bill_sent_at DESC, charges DESC NULLS LAST, cust_id DESC NULLS LAST, pat_acct DESC NULLS LAST) = 1
), billed AS (
  SELECT cust_id, pat_acct, coalesce(sum(charges), 0) AS billed, date_diff('day', CAST(max(bill_sent_at) AS DATE), DATE '2022-01-21') AS age
  FROM latest WHERE pat_acct IS NOT NULL GROUP BY ALL
), owed AS (
  SELECT *, coalesce((SELECT sum(charges) FROM payments p WHERE p.cust_id = b.cust_id AND p.pat_acct = b.pat_acct AND p.duplicate_payment = FALSE), 0) AS paid FROM billed b
)
SELECT cust_id, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS accounts, CAST(sum(billed) AS DECIMAL(28,2)) AS billed, CAST(sum(paid) AS DECIMAL(28,2)) AS paid,
       CAST(sum(CASE WHEN billed > paid THEN billed - paid ELSE 0 END) AS DECIMAL(28,2)) AS open_amount,
       CAST(sum(CASE WHEN paid > billed THEN paid - billed ELSE 0 END) AS DECIMAL(28,2)) AS overpaid
FROM owed GROUP BY ALL
