-- Bills per carrier and sending method, and the alerts and payments that followed them.
WITH bills AS (
  SELECT DISTINCT pm_sk, cust_id, pat_acct, bill_sent_at,
         trim(regexp_replace(upper(insurance_name), '\s+', ' ', 'g')) AS carrier, lower(trim(sending_method)) AS method
  FROM billing WHERE bill_sent_at IS NOT NULL
), alerted AS (
  SELECT DISTINCT b.pm_sk, a.effective_date, max(b.bill_sent_at) AS bill_sent_at
  FROM alerts a JOIN bills b ON b.pm_sk = a.pm_sk AND CAST(b.bill_sent_at AS DATE) <= a.effective_date
  GROUP BY b.pm_sk, a.effective_date
), payment_bills AS (
  SELECT b.cust_id, b.pat_acct, p.trans_date, max(b.bill_sent_at) AS bill_sent_at
  FROM payments p JOIN bills b ON b.cust_id = p.cust_id AND b.pat_acct = p.pat_acct AND CAST(b.bill_sent_at AS DATE) <= p.trans_date
  WHERE p.duplicate_payment = FALSE AND p.charges > 0
  GROUP BY b.cust_id, b.pat_acct, p.trans_date
), paid AS (
  SELECT cust_id, pat_acct, bill_sent_at, min(trans_date) AS paid_on FROM payment_bills GROUP BY ALL
)
SELECT carrier, method, count(*) AS bills,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM alerted a WHERE a.pm_sk = b.pm_sk AND a.bill_sent_at = b.bill_sent_at)) AS alerted,
       count(p.paid_on) AS paid, avg(date_diff('day', CAST(b.bill_sent_at AS DATE), p.paid_on)) AS days_to_pay
FROM bills b LEFT JOIN paid p ON p.cust_id = b.cust_id AND p.pat_acct = b.pat_acct AND p.bill_sent_at = b.bill_sent_at
GROUP BY carrier, method
