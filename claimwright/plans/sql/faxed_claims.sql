-- One row per fax bill of GRANITE claims that carry a fax number.
SELECT p.content['vx_carrier_lob'] AS lob, CAST(b.created_at AS DATE) AS billed_at, p.cust_id, p.pat_acct, p.pm_sk,
       p.content['send_fax_number'] AS fax, p.insurance_name, p.content['vx_claim_type'] AS tp_fp
FROM pre_billing p JOIN billing b ON b.pm_sk = p.pm_sk
WHERE coalesce(p.content['send_fax_number'], '') <> '' AND regexp_matches(p.insurance_name, 'GRANITE', 'i')
  AND b.sending_method = 'fax'
