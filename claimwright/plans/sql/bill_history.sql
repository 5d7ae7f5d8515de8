-- Bills for source ids with open alerts, with the claim's line of business.
SELECT b.src_sk, b.pm_sk, b.cust_id, b.pat_acct, b.claim_num, b.charges, b.insurance_name, b.claim_type,
       b.sending_method, b.fax, b.bill_sent_at, b.created_at, p.content['vx_carrier_lob'] AS lob
FROM billing b LEFT JOIN pre_billing p ON p.pm_sk = b.pm_sk
WHERE b.src_sk IN (SELECT src_sk FROM alerts WHERE processed = FALSE)
