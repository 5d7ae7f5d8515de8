-- Every account's rows in all tables that mention it.
WITH rows AS (
  SELECT cust_id, pat_acct, (processed = false)::int AS held, 0 AS rejected, 0 AS accepted, 0 AS claims, 0 AS bills, NULL::timestamp AS sent, 0 AS open_alerts, 0.00 AS paid, 0 AS invoices FROM pending
  UNION ALL SELECT cust_id, pat_acct, 0, (processed = false)::int, 0, 0, 0, NULL, 0, 0, 0 FROM rejected
  UNION ALL SELECT cust_id, pat_acct, 0, 0, 1, 0, 0, NULL, 0, 0, 0 FROM accepted
  UNION ALL SELECT cust_id, pat_acct, 0, 0, 0, 1, 0, NULL, 0, 0, 0 FROM pre_billing
  UNION ALL SELECT cust_id, pat_acct, 0, 0, 0, 0, 1, bill_sent_at, 0, 0, 0 FROM billing
  UNION ALL SELECT cust_id, pat_acct, 0, 0, 0, 0, 0, NULL, (processed = false)::int, 0, 0 FROM alerts
  UNION ALL SELECT cust_id, pat_acct, 0, 0, 0, 0, 0, NULL, 0, CASE WHEN duplicate_payment = false THEN charges END, 0 FROM payments
  UNION ALL SELECT cust_id, pat_acct, 0, 0, 0, 0, 0, NULL, 0, 0, (duplicate_payment = false)::int FROM invoices
)
SELECT cust_id, split_part(pat_acct, '/', 1) AS account, coalesce(sum(held), 0)::bigint AS held, coalesce(sum(rejected), 0)::bigint AS rejected,
  sum(accepted)::bigint AS accepted, sum(claims)::bigint AS claims, sum(bills)::bigint AS bills, max(sent)::date AS last_billed,
  coalesce(sum(open_alerts), 0)::bigint AS open_alerts, coalesce(sum(paid), 0)::decimal(28,2) AS paid, coalesce(sum(invoices), 0)::bigint AS invoices
FROM rows WHERE pat_acct IS NOT NULL GROUP BY cust_id, split_part(pat_acct, '/', 1)
