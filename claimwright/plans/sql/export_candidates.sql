-- Billed cohort claims created after 2021-08-01 that the export ledger does not hold.
SELECT pm_sk, cust_id, pat_acct, content['vx_carrier_claim_number'] AS vx_carrier_claim_number, created_at
FROM (SELECT p.* FROM pre_billing p
  WHERE p.cust_id IN (101, 102) AND CAST(p.created_at AS DATE) > DATE '2021-08-01'
    AND EXISTS (SELECT 1 FROM billing b WHERE b.pm_sk = p.pm_sk)
    AND NOT EXISTS (SELECT 1 FROM export_ledger l WHERE l.pat_acct = p.pat_acct
                    AND l.vx_carrier_claim_number = p.content['vx_carrier_claim_number']))
