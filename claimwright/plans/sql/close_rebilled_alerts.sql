-- Open alerts whose claim's latest bill is dated on or after the effective date, as closed.
WITH bd AS (SELECT pm_sk, CAST(max(created_at) AS DATE) AS bill_date FROM billing GROUP BY pm_sk)
SELECT a.created_at, a.cust_id, a.pat_acct, a.claim_num, a.pm_sk, a.src_sk, a.charges, a.claim_type,
       a.patient_name, a.policy_number, a.insurance_name, a.vx_carrier_lob, a.work_comp_flag, a.note,
       a.code, a.effective_date, TRUE AS processed, CAST(bd.bill_date AS TIMESTAMP) AS processed_at, a.assigned
FROM alerts a JOIN bd ON a.pm_sk = bd.pm_sk
WHERE a.processed = FALSE AND a.effective_date <= bd.bill_date
