-- Alerts with claim type, line of business and WC flag copied from claims for today's alerts.
SELECT a.created_at, a.cust_id, a.pat_acct, a.claim_num, a.pm_sk, a.src_sk, a.charges,
       CASE WHEN hit THEN c.content['claim_type'] ELSE a.claim_type END AS claim_type,
       a.patient_name, a.policy_number, a.insurance_name,
       CASE WHEN hit THEN c.content['vx_carrier_lob'] ELSE a.vx_carrier_lob END AS vx_carrier_lob,
       CASE WHEN hit THEN nullif(c.content['work_comp_flag'], '') ELSE a.work_comp_flag END AS work_comp_flag,
       a.note, a.code, a.effective_date, a.processed, a.processed_at, a.assigned
FROM (SELECT *, FALSE AS _x FROM alerts) a
LEFT JOIN pre_billing c ON c.pm_sk = a.pm_sk
CROSS JOIN LATERAL (SELECT c.pm_sk IS NOT NULL AND CAST(a.created_at AS DATE) = DATE '2022-01-21' AS hit) h
