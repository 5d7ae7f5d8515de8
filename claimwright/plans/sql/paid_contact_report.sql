-- Delivery routes whose bills were paid and invoiced.
WITH paid AS (
  SELECT cust_id, pat_acct, sum(charges) AS paid, count(*) AS payments, max(trans_date) AS last_paid
  FROM (SELECT DISTINCT * FROM payments WHERE duplicate_payment = FALSE AND charges <> 0) GROUP BY ALL
), invoiced AS (
  SELECT cust_id, pat_acct, CAST(max(invoiced_at) AS DATE) AS last_invoiced FROM invoices WHERE duplicate_payment = FALSE AND invoiced_at IS NOT NULL GROUP BY ALL
), claims AS (
  SELECT DISTINCT cust_id, pat_acct, content['vx_carrier_lob'] AS carrier_lob, content['vx_claim_type'] AS party, nullif(content['edi_payer_id'], '') AS edi_payer_id
  FROM pre_billing WHERE content['vx_carrier_lob'] NOT IN ('AUTO (PERSONAL)', 'AUTO (COMMERCIAL)')
), digits AS (
  SELECT DISTINCT cust_id, pat_acct, pm_sk, bill_sent_at, insurance_name, lower(trim(sending_method)) AS sending_method,
         CASE WHEN lower(trim(sending_method)) IS DISTINCT FROM 'edi' THEN nullif(right(regexp_replace(fax, '\D', '', 'g'), 10), '') END AS fax
  FROM billing
), sent AS (
  SELECT cust_id, pat_acct, insurance_name, sending_method, fax, count(*) AS bills, min(bill_sent_at) AS first, max(bill_sent_at) AS last FROM digits GROUP BY ALL
)
SELECT carrier_lob, party, insurance_name, sending_method, edi_payer_id, substr(fax, 1, 3) || '-' || substr(fax, 4, 3) || '-' || substr(fax, 7) AS fax,
       count(*) AS accounts, CAST(sum(bills) AS BIGINT) AS bills, CAST(min(first) AS DATE) AS first_billed, CAST(max(last) AS DATE) AS last_billed,
       CAST(sum(payments) AS BIGINT) AS payments, sum(paid) AS paid, max(last_paid) AS last_paid, max(last_invoiced) AS last_invoiced
FROM sent JOIN claims USING (cust_id, pat_acct) JOIN paid USING (cust_id, pat_acct) JOIN invoiced USING (cust_id, pat_acct)
WHERE edi_payer_id IS NOT NULL OR fax IS NOT NULL
GROUP BY carrier_lob, party, insurance_name, sending_method, edi_payer_id, fax
